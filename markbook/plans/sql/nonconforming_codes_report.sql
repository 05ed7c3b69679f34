SELECT d.assessment_id, a.local_assessment_id, d.academic_year,
       coalesce(c.n, 0) AS n_results
FROM decoded d
JOIN assessments a USING (assessment_id)
LEFT JOIN (SELECT assessment_id, count(*) AS n FROM assessment_results_by_standard GROUP BY 1) c
  USING (assessment_id)
WHERE NOT d.local_id_conforms
