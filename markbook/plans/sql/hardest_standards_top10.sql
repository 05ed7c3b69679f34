SELECT * FROM (
  SELECT assm_subj, assm_grade, custom_code, score, n_rows,
         row_number() OVER (PARTITION BY assm_subj, assm_grade ORDER BY score ASC NULLS LAST, custom_code) AS rank
  FROM (
    SELECT d.assm_subj, d.assm_grade, r.custom_code,
           sum(r.points) / sum(r.points_possible) * 100 AS score, count(*) AS n_rows
    FROM assessment_results_by_standard r JOIN decoded d USING (assessment_id)
    WHERE r.points_possible > 0 AND r.points IS NOT NULL AND d.local_id_conforms
    GROUP BY ALL
  )
) WHERE rank <= 10
