SELECT d.assessment_id, d.administered_date, d.academic_year,
       date_diff('day', make_date(d.academic_year, 7, 31), d.administered_date)::INTEGER AS days_after,
       coalesce(c.n, 0) AS n_results
FROM dated d
LEFT JOIN (SELECT assessment_id, count(*) AS n FROM assessment_results_by_standard GROUP BY ALL) c
  USING (assessment_id)
WHERE d.in_year = false
