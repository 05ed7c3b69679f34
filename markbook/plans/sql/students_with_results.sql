SELECT ro.* FROM roster ro
WHERE ro.enroll_status = 0 AND EXISTS (
  SELECT 1 FROM assessment_results_by_standard r JOIN assessments a USING (assessment_id)
  WHERE a.academic_year = 2016
    AND regexp_matches(regexp_replace(r.local_student_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
    AND TRY_CAST(regexp_replace(r.local_student_id, '^\s+|\s+$', '', 'g') AS BIGINT) = ro.student_number)
