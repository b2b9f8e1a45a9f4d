SELECT started_at::DATE AS event_day, source_type,
    count(*) FILTER (status = 'started') AS started_events,
    count(*) FILTER (status = 'completed') AS completed_events,
    count(*) FILTER (status = 'failed') AS failed_events,
    sum(if(status = 'completed', new_records, 0))::BIGINT AS new_records,
    sum(if(status = 'completed', updated_records, 0))::BIGINT AS updated_records,
    failed_events / nullif(completed_events + failed_events, 0) AS failure_rate
FROM run_log
GROUP BY event_day, source_type
