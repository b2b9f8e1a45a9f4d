WITH centred AS (
    SELECT *, median(data_value::DECIMAL(28, 6)) OVER (PARTITION BY series_key) AS middle
    FROM {{series_points}}
    WHERE data_value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY series_key) >= 5
), spread AS (
    SELECT *, median(abs(data_value - middle)) OVER (PARTITION BY series_key) AS deviation FROM centred
)
SELECT hash_key, category, element_name, unit, source_ref, data_year, data_value,
    middle::DOUBLE AS median_value, deviation::DOUBLE AS median_deviation
FROM spread
WHERE deviation > 0 AND abs(data_value - middle) > 10 * deviation
