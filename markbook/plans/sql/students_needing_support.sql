SELECT b.schoolid, b.student_number, ro.home_room, ro.lastfirst, b.latest_score
FROM (SELECT schoolid, student_number, max(percent_correct) AS latest_score FROM latest_week GROUP BY ALL) b
JOIN roster ro ON ro.schoolid = b.schoolid AND ro.student_number = b.student_number AND ro.enroll_status = 0
WHERE b.latest_score < 60
