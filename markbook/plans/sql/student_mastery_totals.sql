SELECT schoolid, student_number,
       CASE WHEN count(mastered) = count(*) THEN sum(mastered::BIGINT) END AS n_mastered,
       count(*) AS n_rows,
       CASE WHEN count(mastered) = count(*) THEN sum(mastered::BIGINT) END / count(*) * 100 AS pct
FROM report_rows GROUP BY schoolid, student_number
