WITH facts AS {{folded_facts}}, known AS (
    SELECT * FROM facts
    WHERE data_year IS NOT NULL AND ingested_at <= TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY series_key, data_year ORDER BY ingested_at DESC, hash_key DESC) = 1
)
SELECT hash_key, category, element_name, unit, source_ref, data_year, data_value, ingested_at,
    EXISTS (
        SELECT 1 FROM facts later
        WHERE later.series_key IS NOT DISTINCT FROM known.series_key AND later.data_year = known.data_year
            AND later.ingested_at > TIMESTAMP '2025-07-01' AND later.data_value IS DISTINCT FROM known.data_value
    ) AS revised_later
FROM known
