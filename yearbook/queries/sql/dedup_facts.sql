SELECT hash_key, row_id AS last_row_id, count(*) OVER (PARTITION BY hash_key) AS copies,
    source_ref, element_name, data_year, remark
FROM {{file_facts}}
JOIN file_rows USING (row_id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY hash_key)
