SELECT student_number, lastfirst, schoolid, grade_level, home_room, enroll_status, gender, ethnicity FROM roster
