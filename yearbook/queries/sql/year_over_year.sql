WITH steps AS (
    SELECT hash_key, category, element_name, unit, source_ref, data_year, data_value,
        lag(data_year) OVER series AS prev_year, lag(data_value) OVER series AS prev_value
    FROM {{series_points}}
    WINDOW series AS (PARTITION BY series_key ORDER BY data_year)
)
SELECT *, CASE
    WHEN data_value IS NULL OR prev_value IS NULL THEN NULL
    WHEN data_value = prev_value THEN 0
    WHEN prev_value = 0 THEN 100
    ELSE (data_value::DECIMAL(20, 4) - prev_value)::DOUBLE / prev_value::DOUBLE * 100
END AS pct_change
FROM steps
