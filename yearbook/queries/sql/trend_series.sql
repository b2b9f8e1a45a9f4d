SELECT * EXCLUDE (series_key) FROM {{series_points}}
