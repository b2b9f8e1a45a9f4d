-- Stored facts with the keys under which case and accents do not matter.
SELECT *,
    lower(strip_accents(category)) AS category_key,
    lower(strip_accents(element_name)) AS element_key,
    lower(strip_accents(unit)) AS unit_key,
    lower(strip_accents(source_ref)) AS source_key,
    [category_key, element_key, unit_key, source_key] AS series_key
FROM stored_facts
