WITH incoming AS (
    SELECT * FROM {{file_facts}}
    WHERE reject_reason IS NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY hash_key)
)
SELECT f.hash_key,
    coalesce(s.category, f.category) AS category,
    coalesce(s.element_name, f.element_name) AS element_name,
    if(s.hash_key IS NULL, f.data_year, s.data_year)::INTEGER AS data_year,
    f.stored_value AS data_value, f.unit, 'csv' AS source_type, f.source_ref,
    coalesce(s.ingested_at, TIMESTAMP '2026-02-01') AS ingested_at,
    TIMESTAMP '2026-02-01' AS updated_at,
    r.remark
FROM incoming f
JOIN file_rows r USING (row_id)
LEFT JOIN stored_facts s ON s.hash_key = f.hash_key
UNION ALL
SELECT hash_key, category, element_name, data_year, data_value, unit, source_type, source_ref, ingested_at, updated_at,
    CASE
        WHEN NOT json_valid(raw_json) THEN NULL
        WHEN json_type(raw_json, '$.remark') = 'VARCHAR' THEN json_extract_string(raw_json, '$.remark')
    END
FROM stored_facts
WHERE hash_key NOT IN (SELECT hash_key FROM incoming)
