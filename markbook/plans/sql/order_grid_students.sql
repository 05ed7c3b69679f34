SELECT schoolid, student_number,
       row_number() OVER (PARTITION BY schoolid ORDER BY r.stu_rank NULLS LAST, student_number) AS student_order
FROM (SELECT DISTINCT schoolid, student_number FROM report_rows) s
LEFT JOIN student_ranks r USING (schoolid, student_number)
UNION ALL
SELECT schoolid, NULL, count(DISTINCT student_number) + 1 FROM report_rows GROUP BY schoolid
