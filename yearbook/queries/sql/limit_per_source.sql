SELECT row_id, source_ref, row_number() OVER (PARTITION BY source_ref ORDER BY row_id)::INTEGER AS list_position,
    element_name, data_year
FROM {{normalize_file_rows}}
WHERE data_year IS NULL OR data_year = 0 OR data_year >= 2020
QUALIFY list_position <= 50
