SELECT hash_key,
    sha256(concat_ws('|', category, element_name, coalesce(data_year::VARCHAR, 'null'),
        coalesce(regexp_replace(data_value::VARCHAR, '\.?0{1,4}$', ''), 'null'),
        coalesce(unit, 'null'), coalesce(source_ref, 'null'))) AS expected_key,
    source_ref, data_value, updated_at
FROM stored_facts
WHERE hash_key <> expected_key
