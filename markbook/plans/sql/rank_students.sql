SELECT schoolid, student_number, rank_by, stu_rank FROM student_ranks
