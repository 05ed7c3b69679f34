SELECT student_number, custom_code, count(*) AS n_dates, max(day) AS last_date, arg_max(score, day) AS current_score,
       min(day) FILTER (score >= 80) AS first_mastered,
       CASE WHEN arg_max(score, day) >= 80 THEN 'mastered' WHEN max(score) >= 80 THEN 'lost' ELSE 'not yet' END AS status
FROM (SELECT skey AS student_number, custom_code, administered_date AS day, sum(points) / sum(points_possible) * 100 AS score
      FROM scored JOIN dated USING (assessment_id)
      WHERE points IS NOT NULL AND administered_date IS NOT NULL AND skey IN (SELECT student_number FROM roster)
      GROUP BY ALL)
GROUP BY ALL
