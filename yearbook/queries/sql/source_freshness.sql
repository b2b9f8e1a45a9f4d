WITH configured AS (
    SELECT 'api' AS source_type, resource_id AS source_ref FROM api_sources
    UNION SELECT 'csv', split_part(file_path, '/', -1) FROM file_sources
), completions AS (
    SELECT source_type, source_ref, max(started_at) AS last_completed_at
    FROM run_log WHERE status = 'completed' GROUP BY ALL
), holdings AS (
    SELECT source_type, source_ref, count(*) AS facts, max(updated_at) AS last_update FROM stored_facts GROUP BY ALL
)
SELECT c.source_type, c.source_ref, last_completed_at,
    (
        SELECT count(*) FROM run_log e
        WHERE e.source_type = c.source_type AND e.source_ref = c.source_ref AND e.status = 'failed'
            AND (last_completed_at IS NULL OR e.started_at > last_completed_at)
    ) AS failures_since,
    coalesce(last_completed_at < TIMESTAMP '2025-12-01', true) AS is_stale,
    coalesce(facts, 0) AS record_count, last_update
FROM configured c
LEFT JOIN completions USING (source_type, source_ref)
LEFT JOIN holdings USING (source_type, source_ref)
