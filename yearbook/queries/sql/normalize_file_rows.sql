SELECT row_id, category, element_name, file_year AS data_year, file_value AS data_value, unit, file_name AS source_ref
FROM {{trimmed_file_rows}}
JOIN {{parse_years}} USING (row_id)
JOIN {{parse_values}} USING (row_id)
WHERE element_name IS NOT NULL
