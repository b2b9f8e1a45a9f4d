SELECT 'api' AS source_type, resource_id AS source_ref, max(row_pos) + 1 AS last_offset,
    TIMESTAMP '2026-02-01' AS last_processed_at
FROM api_records
GROUP BY resource_id
UNION ALL
SELECT source_type, source_ref, last_offset, last_processed_at
FROM load_checkpoints
WHERE source_type <> 'api' OR source_ref NOT IN (SELECT resource_id FROM api_records)
