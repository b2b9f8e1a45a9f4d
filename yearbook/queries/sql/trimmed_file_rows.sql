-- File rows with each cell also in trimmed form, blank giving null.
SELECT *,
    nullif(regexp_replace(element_text, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g'), '') AS element_name,
    nullif(regexp_replace(year_text, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g'), '') AS trimmed_year,
    nullif(regexp_replace(value_text, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g'), '') AS trimmed_value,
    nullif(regexp_replace(unit_text, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g'), '') AS unit,
    nullif(regexp_replace(remark, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g'), '') AS trimmed_remark,
    nullif(regexp_replace(contact, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g'), '') AS trimmed_contact
FROM file_rows
