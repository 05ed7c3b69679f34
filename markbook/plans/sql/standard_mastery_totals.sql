SELECT schoolid, custom_code, assm_name,
       sum(CASE WHEN mastered THEN 1 ELSE 0 END) AS n_mastered, count(*) AS n_rows,
       sum(CASE WHEN mastered THEN 1 ELSE 0 END) / count(*) * 100 AS pct
FROM report_rows GROUP BY schoolid, custom_code, assm_name
