WITH events AS (
    SELECT *, status = 'started' AS has_start, lag(status) OVER source AS prev_status,
        lead(status) OVER source AS next_status, lead(log_id) OVER source AS next_id
    FROM run_log
    WHERE status IN ('started', 'completed', 'failed')
    WINDOW source AS (PARTITION BY source_type, source_ref ORDER BY started_at, log_id)
), runs AS (
    SELECT *, CASE WHEN NOT has_start THEN log_id WHEN next_status <> 'started' THEN next_id END AS end_log_id
    FROM events
    WHERE has_start OR prev_status IS DISTINCT FROM 'started'
)
SELECT r.log_id, r.source_type, r.source_ref, r.started_at, has_start,
    coalesce(e.status, 'unfinished') AS outcome, end_log_id, e.total_records,
    if(has_start, (epoch_us(e.started_at) - epoch_us(r.started_at)) // 1000000, NULL) AS duration_seconds
FROM runs r
LEFT JOIN run_log e ON e.log_id = r.end_log_id
