-- The facts of file rows with their fingerprint, reject reason and stored value.
WITH printed AS (
    SELECT *, data_value::VARCHAR AS shortest,
        if(data_value < 0, '-', '') AS minus,
        regexp_replace(split_part(data_value::VARCHAR, 'e', 1), '[.-]', '', 'g') AS digits,
        try_cast(split_part(data_value::VARCHAR, 'e', 2) AS INTEGER) AS exponent
    FROM {{normalize_file_rows}}
), plain AS (
    SELECT *, CASE
        WHEN exponent IS NULL THEN regexp_replace(shortest, '\.0$', '')
        WHEN exponent > 0 THEN minus || rpad(digits, exponent + 1, '0')
        ELSE minus || '0.' || repeat('0', -exponent - 1) || digits
    END AS plain_value
    FROM printed
)
SELECT row_id, category, element_name, data_year, unit, source_ref,
    try_cast(plain_value AS DECIMAL(18, 4)) AS stored_value,
    concat_ws('|', category, element_name, coalesce(data_year::VARCHAR, 'null'), coalesce(plain_value, 'null'),
        coalesce(unit, 'null'), source_ref) AS hash_text,
    sha256(hash_text) AS hash_key,
    CASE
        WHEN length(category) > 64 THEN 'category_too_long'
        WHEN length(element_name) > 255 THEN 'element_too_long'
        WHEN data_year NOT BETWEEN -2147483648 AND 2147483647 THEN 'year_out_of_range'
        WHEN abs(data_value) >= 1e14 THEN 'value_out_of_range'
        WHEN length(unit) > 64 THEN 'unit_too_long'
        WHEN length(source_ref) > 255 THEN 'source_ref_too_long'
    END AS reject_reason
FROM plain
