SELECT element_name,
    first_value(element_name) OVER (PARTITION BY element_key ORDER BY record_count DESC, element_name)
        AS preferred_name,
    record_count, count(*) OVER (PARTITION BY element_key) AS spellings
FROM (SELECT element_name, element_key, count(*) AS record_count FROM {{folded_facts}} GROUP BY ALL)
QUALIFY spellings > 1
