SELECT schoolid, assm_name, coalesce(sum(points), 0) AS points, sum(points_possible) AS points_possible,
       coalesce(sum(points), 0) / sum(points_possible) * 100 AS avg_score,
       CAST(round_even(coalesce(sum(points), 0) / sum(points_possible) * 100, 0) AS BIGINT) || '% Avg' AS label
FROM report_rows GROUP BY schoolid, assm_name
