SELECT schoolid, assm_name, band, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY schoolid, assm_name) AS share
FROM (
  SELECT *, CASE WHEN pc >= 90 AND pc <= 100 THEN '[90,100]' WHEN pc >= 80 AND pc < 90 THEN '[80,90)'
                 WHEN pc >= 70 AND pc < 80 THEN '[70,80)' WHEN pc >= 60 AND pc < 70 THEN '[60,70)'
                 WHEN pc >= 0 AND pc < 60 THEN '[0,60)' END AS band
  FROM (SELECT *, points / nullif(points_possible, 0) * 100 AS pc FROM student_standard)
)
GROUP BY schoolid, assm_name, band
