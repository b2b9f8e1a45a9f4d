WITH numbers AS (
    SELECT row_id,
        try_cast(regexp_extract(
            replace(value_text, ',', ''), '^[\s\v\pZ\x{FEFF}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1
        ) AS DOUBLE) AS api_value,
        try_cast(regexp_extract(
            regexp_replace(value_text, '[^0-9.-]', '', 'g'), '^-?(\d+\.?\d*|\.\d+)'
        ) AS DOUBLE) AS file_value
    FROM file_rows
)
SELECT row_id,
    CASE WHEN api_value = 0 THEN 0 WHEN isfinite(api_value) THEN api_value END AS api_value,
    CASE WHEN file_value = 0 THEN 0 WHEN isfinite(file_value) THEN file_value END AS file_value
FROM numbers
