SELECT schoolid, assm_name, week_number,
       dense_rank() OVER (PARTITION BY schoolid
                          ORDER BY week_number IS NULL OR NOT coalesce(dated, false),
                                   week_number NULLS LAST, assm_name NULLS LAST) AS assm_order
FROM (
  SELECT r.schoolid, r.assm_name, min(r.week_number) AS week_number, bool_or(d.is_dated) AS dated
  FROM report_rows r JOIN dated d USING (assessment_id)
  GROUP BY r.schoolid, r.assm_name
)
