WITH incoming AS {{file_facts}}
SELECT hash_key, source_ref, element_name, data_year, data_value,
    CASE
        WHEN EXISTS (
            SELECT 1 FROM incoming f
            WHERE s.category = f.category AND s.element_name = f.element_name AND s.source_ref = f.source_ref
                AND s.data_year IS NOT DISTINCT FROM f.data_year AND s.unit IS NOT DISTINCT FROM f.unit
        ) THEN 'value_changed'
        ELSE 'withdrawn'
    END AS outcome
FROM stored_facts s
WHERE source_type = 'csv'
    AND source_ref IN (SELECT file_name FROM file_rows)
    AND hash_key NOT IN (SELECT hash_key FROM incoming)
