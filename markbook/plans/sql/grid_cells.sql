SELECT schoolid, student_number, local_assessment_id, assm_name, custom_code, points, points_possible,
       percent_correct, percent_correct >= 80 AS is_mastered,
       CASE WHEN percent_correct >= 90 AND percent_correct <= 100 THEN '[90,100]'
            WHEN percent_correct >= 80 AND percent_correct < 90 THEN '[80,90)'
            WHEN percent_correct >= 70 AND percent_correct < 80 THEN '[70,80)'
            WHEN percent_correct >= 60 AND percent_correct < 70 THEN '[60,70)'
            WHEN percent_correct >= 0 AND percent_correct < 60 THEN '[0,60)' END AS band,
       CAST(round_even(percent_correct, 0) AS BIGINT) || '%' || chr(10) || '('
         || regexp_replace(CAST(points AS VARCHAR), '\.0$', '') || '/'
         || regexp_replace(CAST(points_possible AS VARCHAR), '\.0$', '') || ')' AS label
FROM report_rows
