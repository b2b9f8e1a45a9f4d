SELECT row_id, f.hash_key,
    CASE
        WHEN known.hash_key IS NOT NULL THEN 'stored'
        WHEN EXISTS (
            SELECT 1 FROM stored_facts s
            WHERE s.category = f.category AND s.element_name = f.element_name AND s.source_ref = f.source_ref
                AND s.data_year IS NOT DISTINCT FROM f.data_year AND s.unit IS NOT DISTINCT FROM f.unit
        ) THEN 'correction'
        ELSE 'new'
    END AS outcome,
    known.ingested_at AS stored_since
FROM {{file_facts}} f
LEFT JOIN stored_facts known ON known.hash_key = f.hash_key
