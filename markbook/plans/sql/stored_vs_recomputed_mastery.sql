SELECT assessment_id, count(*) AS n_rows,
       sum(CASE WHEN mastered <> (percent_correct >= 80) THEN 1 ELSE 0 END) AS n_disagree,
       sum(CASE WHEN mastered <> (percent_correct >= 80) THEN 1 ELSE 0 END) / count(*) AS share
FROM assessment_results_by_standard
WHERE points_possible > 0 AND mastered IS NOT NULL AND percent_correct IS NOT NULL
  AND NOT isnan(percent_correct)
GROUP BY assessment_id
