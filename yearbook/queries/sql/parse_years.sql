SELECT row_id,
    try_cast(regexp_extract(trimmed_year, '^[+-]?[0-9]+') AS BIGINT) AS api_year,
    try_cast(regexp_extract(regexp_replace(year_text, '[^0-9-]', '', 'g'), '^-?[0-9]+') AS BIGINT) AS file_year
FROM {{trimmed_file_rows}}
