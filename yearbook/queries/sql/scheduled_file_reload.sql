WITH first_loaded_early AS (
    SELECT hash_key FROM {{file_facts}} JOIN file_rows USING (row_id)
    WHERE reject_reason IS NULL AND landed_at < TIMESTAMP '2026-01-16'
    EXCEPT SELECT hash_key FROM stored_facts
)
SELECT * REPLACE (if(hash_key IN (FROM first_loaded_early), TIMESTAMP '2026-01-16', ingested_at) AS ingested_at)
FROM {{stream_upsert}}
