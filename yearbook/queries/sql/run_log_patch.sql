WITH patches AS (
    SELECT log_id,
        last(status ORDER BY patched_at, patch_id) FILTER (status <> '') AS new_status,
        last(total_records ORDER BY patched_at, patch_id) FILTER (total_records IS NOT NULL) AS total,
        last(new_records ORDER BY patched_at, patch_id) FILTER (new_records IS NOT NULL) AS inserted,
        last(updated_records ORDER BY patched_at, patch_id) FILTER (updated_records IS NOT NULL) AS updated,
        last(error_message ORDER BY patched_at, patch_id) FILTER (error_message <> '') AS message,
        max(patched_at) FILTER (status IN ('completed', 'failed')) AS ended_at
    FROM log_patches
    GROUP BY log_id
)
SELECT log_id, source_ref, coalesce(new_status, status) AS status, coalesce(total, total_records) AS total_records,
    coalesce(inserted, new_records) AS new_records, coalesce(updated, updated_records) AS updated_records,
    coalesce(message, error_message) AS error_message, started_at, coalesce(ended_at, completed_at) AS completed_at
FROM run_log
LEFT JOIN patches USING (log_id)
