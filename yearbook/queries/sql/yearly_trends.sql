SELECT * EXCLUDE (last_update) FROM {{stream_yearly_trends}} ORDER BY data_year, category
