SELECT assessment_id, administered_date, is_dated, in_year FROM dated
