SELECT schoolid, student_number, local_assessment_id, assm_name, points, points_possible,
       points / nullif(points_possible, 0) * 100 AS percent_correct,
       CAST(round_even(points / nullif(points_possible, 0) * 100, 0) AS BIGINT) || '% ('
         || regexp_replace(CAST(points AS VARCHAR), '\.0$', '') || '/'
         || regexp_replace(CAST(points_possible AS VARCHAR), '\.0$', '') || ')' AS label
FROM (
  SELECT schoolid, student_number, local_assessment_id, assm_name,
         CASE WHEN count(points) = count(*) THEN sum(points) END AS points,
         CASE WHEN count(points_possible) = count(*) THEN sum(points_possible) END AS points_possible
  FROM report_rows GROUP BY ALL
)
