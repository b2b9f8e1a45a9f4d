SELECT hash_key, category, element_name, data_year, data_value, unit, source_ref
FROM {{folded_facts}}
WHERE category_key IN ('tourism', 'schooling', 'farming', 'health')
    AND data_year BETWEEN 2019 AND 2024
    AND (contains(element_key, 'cafe') OR contains(element_key, 'share of'))
