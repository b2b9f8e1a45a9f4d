SELECT min(category) AS category, min(element_name) AS element_name, min(unit) AS unit,
    count(*) AS record_count, count(data_value) AS valued_count, count(DISTINCT source_key) AS data_sources,
    min(data_year) AS min_year, max(data_year) AS max_year, min(data_value) AS min_value, max(data_value) AS max_value
FROM {{folded_facts}}
GROUP BY category_key, element_key, unit_key
