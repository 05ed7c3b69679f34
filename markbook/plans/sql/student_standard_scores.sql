SELECT *, points / nullif(points_possible, 0) * 100 AS percent_correct,
       points / nullif(points_possible, 0) * 100 >= 80 AS is_mastered
FROM student_standard
