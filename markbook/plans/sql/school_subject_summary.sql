SELECT schoolid, assm_subj, academic_year, count(DISTINCT student_number) AS n_students,
       sum(points) FILTER (WHERE points IS NOT NULL AND points_possible IS NOT NULL)
         / sum(points_possible) FILTER (WHERE points IS NOT NULL AND points_possible IS NOT NULL) * 100 AS avg_score,
       count(*) FILTER (WHERE m) / nullif(count(m), 0) AS share_mastered
FROM by_year GROUP BY schoolid, assm_subj, academic_year
