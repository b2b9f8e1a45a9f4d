SELECT row_id, f.category, element_name, unit, source_ref, data_year::INTEGER AS data_year,
    stored_value AS data_value, landed_at, count(*) OVER figure AS reports
FROM {{file_facts}} f
JOIN file_rows USING (row_id)
WHERE reject_reason IS NULL AND data_year IS NOT NULL
WINDOW figure AS (PARTITION BY f.category, element_name, unit, source_ref, f.data_year)
QUALIFY row_number() OVER (figure ORDER BY landed_at DESC, row_id DESC) = 1
