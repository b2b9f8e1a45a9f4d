SELECT *, row_number() OVER (ORDER BY record_count DESC, category)::INTEGER AS list_position
FROM (SELECT min(category) AS category, count(*) AS record_count FROM {{folded_facts}} GROUP BY category_key)
