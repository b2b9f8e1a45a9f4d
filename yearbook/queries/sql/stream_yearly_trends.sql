SELECT data_year, min(category) AS category, count(*) AS record_count,
    count(DISTINCT element_key) AS unique_elements, max(updated_at) AS last_update
FROM {{folded_facts}}
WHERE data_year IS NOT NULL
GROUP BY data_year, category_key
