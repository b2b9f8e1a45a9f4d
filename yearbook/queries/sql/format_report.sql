SELECT hash_key, category, data_year,
    if(length(element_name) > 40, element_name[:37] || '...', element_name) AS element_label,
    coalesce(
        if(data_value < 0, '-', '')
            || replace(format('{:,}', cents // 100), ',', '.')
            || regexp_replace(format(',{:02d}', cents % 100), ',?0*$', ''),
        '-'
    ) AS value_label
FROM (SELECT *, floor(abs(data_value)::DECIMAL(28, 4) * 100 + 0.5)::BIGINT AS cents FROM stored_facts)
