SELECT assessment_id, local_assessment_id, local_id_conforms, assm_type, assm_grade, assm_subj,
       assm_unit, assm_week, assm_school, assm_name
FROM decoded
