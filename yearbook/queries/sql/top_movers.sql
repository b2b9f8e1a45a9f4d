SELECT hash_key, category, element_name, unit, source_ref, data_year, pct_change,
    row_number() OVER (
        PARTITION BY data_year, lower(strip_accents(category)) ORDER BY round(abs(pct_change), 6) DESC, hash_key
    )::INTEGER AS list_position
FROM {{year_over_year}}
WHERE prev_year = data_year - 1 AND pct_change IS NOT NULL
QUALIFY list_position <= 10
