, per_year AS (
  SELECT assm_subj, assm_grade, custom_code, academic_year, count(*) AS n,
         count(*) FILTER (WHERE m) AS n_mastered, count(*) FILTER (WHERE m) / count(*) AS share
  FROM by_year WHERE academic_year IS NOT NULL GROUP BY ALL
)
SELECT a.*, a.share - b.share AS change
FROM per_year a LEFT JOIN per_year b
  ON a.assm_subj IS NOT DISTINCT FROM b.assm_subj AND a.assm_grade IS NOT DISTINCT FROM b.assm_grade
 AND a.custom_code IS NOT DISTINCT FROM b.custom_code AND b.academic_year = a.academic_year - 1
