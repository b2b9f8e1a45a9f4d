WITH versions AS (
    SELECT *, lag(hash_key) OVER figure AS prev_hash_key, lag(data_value) OVER figure AS prev_value
    FROM {{folded_facts}}
    WHERE data_year IS NOT NULL
    WINDOW figure AS (PARTITION BY series_key, data_year ORDER BY ingested_at, hash_key)
)
SELECT hash_key, element_name, source_ref, data_year, data_value, ingested_at, prev_hash_key, prev_value,
    (data_value::DECIMAL(19, 4) - prev_value)::DECIMAL(19, 4) AS value_change,
    row_number() OVER (PARTITION BY series_key, data_year ORDER BY ingested_at, hash_key)::INTEGER AS revision_no
FROM versions
WHERE prev_hash_key IS NOT NULL AND data_value IS DISTINCT FROM prev_value
