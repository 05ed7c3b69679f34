SELECT student_number, assm_subj, assm_unit, fsa_score, unit_score, unit_score - fsa_score AS gain
FROM (
  SELECT student_number, assm_subj, assm_unit,
         CASE WHEN count(*) FILTER (WHERE assm_type = 'FSA') > 0
               AND count(points) FILTER (WHERE assm_type = 'FSA') = count(*) FILTER (WHERE assm_type = 'FSA')
              THEN sum(points) FILTER (WHERE assm_type = 'FSA')
                   / sum(points_possible) FILTER (WHERE assm_type = 'FSA') * 100 END AS fsa_score,
         CASE WHEN count(*) FILTER (WHERE assm_type = 'Unit') > 0
               AND count(points) FILTER (WHERE assm_type = 'Unit') = count(*) FILTER (WHERE assm_type = 'Unit')
              THEN sum(points) FILTER (WHERE assm_type = 'Unit')
                   / sum(points_possible) FILTER (WHERE assm_type = 'Unit') * 100 END AS unit_score
  FROM report_rows WHERE assm_type IN ('FSA', 'Unit')
  GROUP BY student_number, assm_subj, assm_unit
)
