, each_standard AS (
  SELECT assessment_id, skey, custom_code, sum(points) / sum(points_possible) * 100 AS score
  FROM scored SEMI JOIN assessments USING (assessment_id)
  WHERE points IS NOT NULL AND skey IN (SELECT student_number FROM roster) GROUP BY ALL
), complete AS (
  SELECT *, sum(score) OVER (PARTITION BY assessment_id, skey) AS total
  FROM each_standard JOIN (SELECT assessment_id, count(DISTINCT custom_code) AS n_standards FROM each_standard GROUP BY ALL) USING (assessment_id)
  QUALIFY count(*) OVER (PARTITION BY assessment_id, skey) = n_standards
), items AS (
  SELECT assessment_id, sum(v) AS item_variance FROM (SELECT assessment_id, var_pop(score) AS v FROM complete GROUP BY assessment_id, custom_code) GROUP BY ALL
), students AS (
  SELECT assessment_id, count(*) AS n, var_pop(total) AS v, max(total) - min(total) AS spread
  FROM (SELECT DISTINCT assessment_id, skey, total FROM complete) GROUP BY ALL
)
SELECT assessment_id, count(DISTINCT custom_code) AS n_standards, coalesce(any_value(n), 0) AS n_students,
       CASE WHEN count(DISTINCT custom_code) > 1 AND any_value(n) > 1 AND any_value(spread) > 1e-9
            THEN count(DISTINCT custom_code) / (count(DISTINCT custom_code) - 1) * (1 - any_value(item_variance) / any_value(v)) END AS alpha
FROM each_standard LEFT JOIN students USING (assessment_id) LEFT JOIN items USING (assessment_id)
GROUP BY assessment_id
