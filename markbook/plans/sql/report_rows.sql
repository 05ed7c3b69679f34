-- Shared CTEs (DuckDB): decoded and dated assessments, and scored result rows matched to the roster.
decoded AS (
  SELECT assessment_id, academic_year, administered_at, description AS assessment_description,
         code AS local_assessment_id, assm_type, assm_type IS NOT NULL AS local_id_conforms,
         assm_grade, assm_subj, assm_unit, assm_week, assm_school,
         CASE WHEN assm_type = 'FSA' THEN assm_grade || ' ' || subj_cap || ' Unit ' || regexp_extract(assm_unit, '\d+')
                   || ', Week ' || regexp_extract(assm_week, '\d+') || chr(10) || 'Type: FSA'
              WHEN assm_type = 'Unit' THEN assm_grade || ' ' || subj_cap || ' Unit ' || regexp_extract(assm_unit, '\d+')
                   || chr(10) || 'Type: Unit' END AS assm_name,
         TRY_CAST(regexp_extract(assm_week, '[0-9]+') AS INTEGER) AS week_number
  FROM (
    SELECT *, CASE WHEN length(assm_subj) > 1 THEN upper(assm_subj[1]) || assm_subj[2:] ELSE assm_subj END AS subj_cap,
           CASE WHEN assm_type = 'Unit' THEN '99' ELSE nullif(regexp_extract(code, 'w\d+'), '') END AS assm_week
    FROM (
      SELECT *, CASE WHEN regexp_matches(code, '^\d\.[a-z]+\.u\d{1,2}\.w\d{1,2}\.[a-z]{3,4}$') THEN 'FSA'
                     WHEN regexp_matches(code, '^\d\.[a-z]+\.u\d{1,2}\.[a-z]{3,4}$') THEN 'Unit' END AS assm_type,
             nullif(regexp_extract(code, '^\d'), '') AS assm_grade,
             nullif(regexp_extract(code, '[a-z]+'), '') AS assm_subj,
             nullif(regexp_extract(code, 'u\d+'), '') AS assm_unit,
             nullif(regexp_extract(code, '[a-z]+$'), '') AS assm_school
      FROM (SELECT *, lower(regexp_replace(local_assessment_id, '^\s+|\s+$', '', 'g')) AS code FROM assessments)
    )
  )
),
dated AS (
  SELECT assessment_id, academic_year, day AS administered_date, day IS NOT NULL AS is_dated,
         CASE WHEN day IS NULL OR academic_year IS NULL THEN NULL
              ELSE day BETWEEN make_date(academic_year - 1, 8, 1) AND make_date(academic_year, 7, 31) END AS in_year
  FROM (
    SELECT assessment_id, academic_year,
           CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE
                WHEN regexp_matches(s, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN try_strptime(s, '%Y/%-m/%-d')::DATE
                WHEN regexp_matches(s, '^[0-9]{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END AS day
    FROM (SELECT *, regexp_replace(administered_at, '^\s+|\s+$', '', 'g') AS s FROM assessments)
  )
),
scored AS (
  SELECT assessment_id, custom_code,
         trim(regexp_replace(description, '\s+', ' ', 'g')) AS standard_description,
         points, points_possible,
         CASE WHEN isnan(percent_correct) THEN NULL ELSE percent_correct END AS percent_correct, mastered,
         CASE WHEN regexp_matches(regexp_replace(local_student_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(local_student_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS skey
  FROM assessment_results_by_standard WHERE points_possible > 0
),
report_rows AS (
  SELECT s.*, d.local_assessment_id, d.assm_type, d.assm_grade, d.assm_subj, d.assm_unit, d.assm_week,
         d.assm_name, d.week_number, d.academic_year, d.administered_at,
         ro.student_number, ro.schoolid, ro.grade_level, ro.home_room, ro.lastfirst, ro.enroll_status
  FROM scored s JOIN decoded d USING (assessment_id) JOIN roster ro ON ro.student_number = s.skey
),
student_standard AS (
  SELECT schoolid, student_number, assm_name, assm_week, assm_type, custom_code, standard_description,
         CASE WHEN count(points) = count(*) THEN sum(points) END AS points,
         CASE WHEN count(points_possible) = count(*) THEN sum(points_possible) END AS points_possible
  FROM report_rows GROUP BY ALL
)
,
student_assessment AS (
  SELECT schoolid, student_number, local_assessment_id, assm_name, week_number,
         CASE WHEN count(points) = count(*) THEN sum(points) END AS points,
         CASE WHEN count(points_possible) = count(*) THEN sum(points_possible) END AS points_possible
  FROM report_rows GROUP BY ALL
),
latest_week AS (
  SELECT schoolid, student_number, local_assessment_id, assm_name, week_number,
         points / nullif(points_possible, 0) * 100 AS percent_correct
  FROM student_assessment WHERE week_number IS NOT NULL
  QUALIFY week_number = max(week_number) OVER (PARTITION BY schoolid, student_number)
),
student_ranks AS (
  SELECT schoolid, student_number, rank_by,
         row_number() OVER (PARTITION BY schoolid ORDER BY rank_by DESC NULLS LAST, student_number) AS stu_rank
  FROM (
    SELECT *, CASE WHEN wk < max(wk) OVER (PARTITION BY schoolid) THEN 120.0 ELSE best END AS rank_by
    FROM (SELECT schoolid, student_number, max(week_number) AS wk, max(percent_correct) AS best
          FROM latest_week GROUP BY ALL)
  )
),
by_year AS (
  SELECT *, points / nullif(points_possible, 0) * 100 >= 80 AS m
  FROM (
    SELECT schoolid, student_number, assm_name, assm_week, assm_type, custom_code, standard_description,
           assm_subj, assm_grade, academic_year,
           CASE WHEN count(points) = count(*) THEN sum(points) END AS points,
           CASE WHEN count(points_possible) = count(*) THEN sum(points_possible) END AS points_possible
    FROM report_rows WHERE assm_type IS NOT NULL GROUP BY ALL
  )
)
