SELECT row_number() OVER (ORDER BY data_year DESC NULLS LAST, data_value DESC NULLS LAST, hash_key) AS list_position,
    hash_key, category, element_name, data_year, data_value, unit, count(*) OVER () AS total_records
FROM stored_facts
QUALIFY list_position BETWEEN 201 AND 300
