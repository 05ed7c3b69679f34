SELECT r.assessment_id, r.local_student_id, r.custom_code, r.points, r.points_possible, a.academic_year
FROM assessment_results_by_standard r JOIN assessments a USING (assessment_id)
WHERE a.academic_year = 2016
