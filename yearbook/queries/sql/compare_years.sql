SELECT category, element_name, unit, source_ref,
    max(data_value) FILTER (data_year = 2020) AS value_2020,
    max(data_value) FILTER (data_year = 2021) AS value_2021,
    max(data_value) FILTER (data_year = 2022) AS value_2022,
    max(data_value) FILTER (data_year = 2023) AS value_2023,
    max(data_value) FILTER (data_year = 2024) AS value_2024,
    count(data_value)::INTEGER AS years_with_value
FROM {{series_points}}
WHERE data_year BETWEEN 2020 AND 2024
GROUP BY ALL
