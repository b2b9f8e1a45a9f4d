WITH labelled AS (
    SELECT min(category) OVER (PARTITION BY category_key) AS category, data_year, data_value FROM {{folded_facts}}
)
SELECT 'category_year' AS facet, category, data_year, count(*) AS record_count, count(data_value) AS valued_count
FROM labelled GROUP BY category, data_year
UNION ALL SELECT 'category', category, NULL, count(*), count(data_value) FROM labelled GROUP BY category
UNION ALL SELECT 'year', NULL, data_year, count(*), count(data_value) FROM labelled GROUP BY data_year
UNION ALL SELECT 'all', NULL, NULL, count(*), count(data_value) FROM labelled HAVING count(*) > 0
