SELECT 'student_assessment' AS row_kind, schoolid, student_number, local_assessment_id, assm_name,
       NULL AS custom_code, points, points_possible, points / nullif(points_possible, 0) * 100 AS percent_correct
FROM student_assessment
UNION ALL
SELECT 'student_total', schoolid, student_number, NULL, NULL, NULL, n::DOUBLE, d::DOUBLE, n / d * 100
FROM (SELECT schoolid, student_number, count(*) AS d,
             CASE WHEN count(mastered) = count(*) THEN sum(mastered::BIGINT) END AS n
      FROM report_rows GROUP BY schoolid, student_number)
UNION ALL
SELECT 'standard_total', schoolid, NULL, NULL, assm_name, custom_code, n::DOUBLE, d::DOUBLE, n / d * 100
FROM (SELECT schoolid, custom_code, assm_name, count(*) AS d, count(*) FILTER (WHERE mastered) AS n
      FROM report_rows GROUP BY schoolid, custom_code, assm_name)
UNION ALL
SELECT 'assessment_average', schoolid, NULL, NULL, assm_name, NULL, n, d, n / d * 100
FROM (SELECT schoolid, assm_name, coalesce(sum(points), 0) AS n, sum(points_possible) AS d
      FROM report_rows GROUP BY schoolid, assm_name)
UNION ALL
SELECT 'overall', schoolid, NULL, NULL, NULL, NULL, n, d, n / d * 100
FROM (SELECT schoolid, coalesce(sum(n), 0)::DOUBLE AS n, sum(d)::DOUBLE AS d
      FROM (SELECT schoolid, student_number, count(*) AS d,
                   CASE WHEN count(mastered) = count(*) THEN sum(mastered::BIGINT) END AS n
            FROM report_rows GROUP BY schoolid, student_number)
      GROUP BY schoolid)
