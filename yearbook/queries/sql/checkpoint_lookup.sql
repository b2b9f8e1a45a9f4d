WITH sources AS (
    SELECT source_id, resource_id, coalesce(last_offset, 0) AS start_offset
    FROM api_sources
    LEFT JOIN load_checkpoints ON source_type = 'api' AND source_ref = resource_id
)
SELECT source_id, resource_id, start_offset,
    count(DISTINCT row_pos) FILTER (row_pos >= start_offset) AS pending_records,
    coalesce(start_offset > max(row_pos) + 1, false) AS past_end
FROM sources
LEFT JOIN api_records USING (resource_id)
GROUP BY source_id, resource_id, start_offset
