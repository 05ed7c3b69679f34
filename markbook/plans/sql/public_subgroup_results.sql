, pairs AS (
  SELECT academic_year, assm_subj, skey, custom_code, sum(points) / sum(points_possible) * 100 >= 80 AS m
  FROM scored JOIN decoded USING (assessment_id) WHERE points IS NOT NULL AND local_id_conforms GROUP BY ALL
), members AS (
  SELECT student_number, schoolid, 'all' AS breakdown, NULL AS group_value FROM roster
  UNION SELECT student_number, schoolid, 'gender', gender FROM roster
  UNION SELECT student_number, schoolid, 'ethnicity', ethnicity FROM roster
), groups AS (
  SELECT schoolid, academic_year, assm_subj, breakdown, group_value, count(DISTINCT skey) AS n, avg(m::INT) AS share
  FROM pairs JOIN members ON skey = student_number GROUP BY ALL
), small AS (
  SELECT *, coalesce(sum(n) FILTER (n < 10) OVER part, 0) AS n_small,
         row_number() OVER (PARTITION BY schoolid, academic_year, assm_subj, breakdown, n >= 10 ORDER BY n, group_value NULLS LAST) AS place
  FROM groups WINDOW part AS (PARTITION BY schoolid, academic_year, assm_subj, breakdown)
), marked AS (
  SELECT *, n < 10 OR (n_small BETWEEN 1 AND 9 AND place = 1) AS is_hidden FROM small
)
SELECT schoolid, academic_year, assm_subj, breakdown, group_value, CASE WHEN NOT is_hidden THEN n END AS n_students,
       CASE WHEN NOT is_hidden THEN round_even(share * 100, 0) END AS pct_mastered, is_hidden
FROM marked
