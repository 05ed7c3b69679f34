SELECT r.assessment_id, r.local_student_id, r.custom_code, r.description AS standard_description,
       r.points, r.points_possible,
       CASE WHEN isnan(r.percent_correct) THEN NULL ELSE r.percent_correct END AS percent_correct, r.mastered,
       d.local_assessment_id, d.assessment_description, d.administered_at, d.academic_year,
       d.local_id_conforms, d.assm_type, d.assm_grade, d.assm_subj, d.assm_unit, d.assm_week,
       d.assm_school, d.assm_name
FROM assessment_results_by_standard r JOIN decoded d USING (assessment_id)
