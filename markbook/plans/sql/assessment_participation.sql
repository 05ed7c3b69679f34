, enrolled AS (SELECT DISTINCT student_number, schoolid, grade_level FROM roster WHERE enroll_status = 0),
taken AS (
  SELECT DISTINCT assessment_id,
         CASE WHEN regexp_matches(regexp_replace(local_student_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(local_student_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS student_number
  FROM assessment_results_by_standard
),
tested AS (
  SELECT e.schoolid, t.assessment_id, e.grade_level, count(DISTINCT e.student_number) AS n_tested
  FROM taken t
  JOIN (SELECT assessment_id, TRY_CAST(assm_grade AS INTEGER) AS grade FROM decoded WHERE local_id_conforms) g
    USING (assessment_id)
  JOIN enrolled e ON e.student_number = t.student_number AND e.grade_level = g.grade
  GROUP BY ALL
),
sizes AS (SELECT schoolid, grade_level, count(DISTINCT student_number) AS n_enrolled FROM enrolled GROUP BY ALL)
SELECT t.schoolid, t.assessment_id, t.n_tested, coalesce(s.n_enrolled, 0) AS n_enrolled,
       t.n_tested / nullif(s.n_enrolled, 0) AS rate
FROM tested t LEFT JOIN sizes s ON s.schoolid = t.schoolid AND s.grade_level = t.grade_level
