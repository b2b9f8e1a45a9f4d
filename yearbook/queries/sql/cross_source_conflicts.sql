SELECT min(category) AS category, min(element_name) AS element_name, min(unit) AS unit, data_year,
    count(*) AS data_sources, count(DISTINCT data_value) AS distinct_values,
    min(data_value) AS min_value, max(data_value) AS max_value
FROM {{series_points}}
WHERE data_value IS NOT NULL AND source_ref IS NOT NULL
GROUP BY series_key[1:3], data_year
HAVING distinct_values > 1
