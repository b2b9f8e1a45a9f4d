SELECT row_id, element_name, unit, trimmed_remark AS remark
FROM {{trimmed_file_rows}}
WHERE element_name IS NOT NULL
