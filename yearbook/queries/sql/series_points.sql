-- The latest fact of each series and plausible year, under the series' smallest spellings.
SELECT series_key, hash_key,
    min(category) OVER series AS category,
    min(element_name) OVER series AS element_name,
    min(unit) OVER series AS unit,
    min(source_ref) OVER series AS source_ref,
    data_year, data_value, count(*) OVER point AS versions
FROM {{folded_facts}}
WHERE data_year BETWEEN 1900 AND 2036
WINDOW series AS (PARTITION BY series_key), point AS (PARTITION BY series_key, data_year)
QUALIFY row_number() OVER (point ORDER BY updated_at DESC, hash_key DESC) = 1
