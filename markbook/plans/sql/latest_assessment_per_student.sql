SELECT schoolid, student_number, local_assessment_id, assm_name, week_number, percent_correct FROM latest_week
