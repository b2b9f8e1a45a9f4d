SELECT count(*) AS total_records, count(DISTINCT category_key) AS total_categories,
    count(DISTINCT element_key) AS total_elements, min(data_year) AS min_year, max(data_year) AS max_year,
    max(updated_at) AS last_update
FROM {{folded_facts}}
