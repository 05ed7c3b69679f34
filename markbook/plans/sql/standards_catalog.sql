SELECT custom_code, standard_description, n_rows,
       row_number() OVER (ORDER BY custom_code, standard_description NULLS LAST) AS standard_order
FROM (
  SELECT custom_code, trim(regexp_replace(description, '\s+', ' ', 'g')) AS standard_description,
         count(*) AS n_rows
  FROM assessment_results_by_standard GROUP BY ALL
)
