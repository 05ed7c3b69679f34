SELECT schoolid, CAST(coalesce(sum(n_mastered), 0) AS BIGINT) AS n_mastered, CAST(sum(n_rows) AS BIGINT) AS n_rows,
       coalesce(sum(n_mastered), 0) / sum(n_rows) * 100 AS pct,
       CAST(round_even(coalesce(sum(n_mastered), 0) / sum(n_rows) * 100, 0) AS BIGINT) || '% Avg' AS label
FROM (
  SELECT schoolid, student_number,
         CASE WHEN count(mastered) = count(*) THEN sum(mastered::BIGINT) END AS n_mastered, count(*) AS n_rows
  FROM report_rows GROUP BY schoolid, student_number
) GROUP BY schoolid
