WITH steps AS (
    SELECT category, element_name, unit, source_ref, data_year AS next_year, data_value::DECIMAL(28, 4) AS next_value,
        lag(data_year) OVER series AS prev_year, lag(data_value::DECIMAL(28, 4)) OVER series AS prev_value
    FROM {{series_points}}
    WHERE data_value IS NOT NULL
    WINDOW series AS (PARTITION BY series_key ORDER BY data_year)
)
SELECT category, element_name, unit, source_ref, data_year, prev_year, next_year,
    (prev_value * (next_year - data_year) + next_value * (data_year - prev_year))::DOUBLE / (next_year - prev_year)
        AS filled_value
FROM (SELECT *, unnest(range(prev_year + 1, next_year))::INTEGER AS data_year FROM steps)
