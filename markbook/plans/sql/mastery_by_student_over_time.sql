SELECT schoolid, student_number, assm_name, assm_week, assm_type, custom_code, points, points_possible,
       points / nullif(points_possible, 0) * 100 AS score,
       points / nullif(points_possible, 0) * 100 >= 80 AS is_mastered,
       CASE WHEN assm_type = 'Unit' THEN 99 ELSE TRY_CAST(regexp_extract(assm_week, '[0-9]+') AS INTEGER) END AS week_number
FROM (
  SELECT schoolid, student_number, assm_name, assm_week, assm_type, custom_code,
         CASE WHEN count(points) = count(*) THEN sum(points) END AS points,
         CASE WHEN count(points_possible) = count(*) THEN sum(points_possible) END AS points_possible
  FROM report_rows GROUP BY ALL
)
