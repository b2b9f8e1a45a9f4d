SELECT min(category) AS category, count(*) AS total_records, count(DISTINCT element_key) AS unique_elements,
    min(data_year) AS min_year, max(data_year) AS max_year, count(DISTINCT source_key) AS data_sources
FROM {{folded_facts}}
GROUP BY category_key
