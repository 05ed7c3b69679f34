SELECT schoolid, assm_name, assm_week, assm_type, custom_code, standard_description,
       count(*) AS n_stus,
       CASE WHEN count(m) = count(*) THEN sum(m::BIGINT) END AS n_mastered,
       round_even(CASE WHEN count(m) = count(*) THEN sum(m::BIGINT) END / count(*) * 100, 0) AS pct_mastered,
       CASE WHEN count(points) = count(*) THEN sum(points) END
         / nullif(CASE WHEN count(points_possible) = count(*) THEN sum(points_possible) END, 0) * 100 AS avg_score
FROM (SELECT *, points / nullif(points_possible, 0) * 100 >= 80 AS m FROM student_standard)
GROUP BY schoolid, assm_name, assm_week, assm_type, custom_code, standard_description
