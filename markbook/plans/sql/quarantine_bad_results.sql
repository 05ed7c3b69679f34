SELECT r.*,
       CASE WHEN NOT coalesce(regexp_matches(regexp_replace(r.local_student_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$'), false)
                 OR TRY_CAST(regexp_replace(r.local_student_id, '^\s+|\s+$', '', 'g') AS BIGINT) IS NULL
              THEN 'bad_student_key'
            WHEN NOT EXISTS (SELECT 1 FROM roster ro WHERE ro.student_number
                             = TRY_CAST(regexp_replace(r.local_student_id, '^\s+|\s+$', '', 'g') AS BIGINT))
              THEN 'unknown_student'
            WHEN NOT EXISTS (SELECT 1 FROM assessments a WHERE a.assessment_id = r.assessment_id)
              THEN 'unknown_assessment'
            WHEN r.points_possible IS NULL OR r.points_possible <= 0 THEN 'extra_credit'
            WHEN r.points IS NULL THEN 'missing_points'
            WHEN r.percent_correct IS NULL OR isnan(r.percent_correct) OR r.percent_correct < 0
                 OR r.percent_correct > 100 THEN 'bad_score'
       END AS reason
FROM assessment_results_by_standard r
