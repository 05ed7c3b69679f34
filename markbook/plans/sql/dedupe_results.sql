SELECT d.*, v.variants > 1 AS conflict
FROM (
  SELECT assessment_id, local_student_id, custom_code, description, points, points_possible,
         percent_correct, mastered, count(*) AS copies
  FROM assessment_results_by_standard GROUP BY ALL
) d
JOIN (
  SELECT assessment_id, local_student_id, custom_code, count(*) AS variants
  FROM (SELECT DISTINCT * FROM assessment_results_by_standard) GROUP BY ALL
) v ON d.assessment_id IS NOT DISTINCT FROM v.assessment_id
   AND d.local_student_id IS NOT DISTINCT FROM v.local_student_id
   AND d.custom_code IS NOT DISTINCT FROM v.custom_code
