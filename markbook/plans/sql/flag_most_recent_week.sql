SELECT schoolid, assm_name, week_number,
       CASE WHEN week_number IS NOT NULL THEN week_number = max(week_number) OVER (PARTITION BY schoolid) END AS most_recent
FROM (SELECT schoolid, assm_name, min(week_number) AS week_number FROM report_rows GROUP BY schoolid, assm_name)
