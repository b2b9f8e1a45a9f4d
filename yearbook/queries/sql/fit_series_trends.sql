WITH sums AS (
    SELECT category, element_name, unit, source_ref, count(*) AS n, max(data_year) + 1 AS forecast_year,
        sum(data_year)::BIGINT AS x, sum(data_year * data_year)::BIGINT AS xx,
        sum(data_value) AS y, sum(data_value::DECIMAL(28, 4) * data_year) AS xy
    FROM {{series_points}}
    WHERE data_value IS NOT NULL
    GROUP BY ALL
)
SELECT category, element_name, unit, source_ref, n::INTEGER AS points,
    (n * xy - x * y)::DOUBLE / (n * xx - x * x) AS slope,
    forecast_year, y::DOUBLE / n + slope * (forecast_year - x / n) AS forecast_value
FROM sums
WHERE n >= 3
