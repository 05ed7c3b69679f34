, each_standard AS (
  SELECT assm_subj, skey, custom_code AS code, (sum(points) / sum(points_possible) * 100 >= 80)::INT AS m
  FROM scored JOIN decoded USING (assessment_id)
  WHERE points IS NOT NULL AND local_id_conforms AND skey IN (SELECT student_number FROM roster) GROUP BY ALL
)
SELECT assm_subj, a.code AS first_code, b.code AS then_code, count(*) AS n_students, sum(a.m)::BIGINT AS n_first,
       avg(b.m) FILTER (a.m = 1) AS rate_with, avg(b.m) FILTER (a.m = 0) AS rate_without,
       avg(b.m) FILTER (a.m = 1) - avg(b.m) FILTER (a.m = 0) AS gain
FROM each_standard a JOIN each_standard b USING (assm_subj, skey) WHERE a.code <> b.code
GROUP BY ALL
