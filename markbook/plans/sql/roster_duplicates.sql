SELECT student_number, count(*) AS n_rows, count(DISTINCT schoolid) AS n_schools,
       coalesce(bool_or(enroll_status = 0), false) AS any_enrolled
FROM roster GROUP BY student_number HAVING count(*) >= 2
