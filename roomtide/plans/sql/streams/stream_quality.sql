SELECT sensor_type, count(*) FILTER (verdict = 'valid') AS total_readings,
       count(*) FILTER (verdict = 'wrong_type') AS invalid_readings,
       count(*) FILTER (verdict = 'missing_field') AS missing_values,
       count(*) FILTER (verdict = 'out_of_range') AS out_of_range_values
FROM (VALUES ('temperature'), ('humidity'), ('motion')) AS types (sensor_type)
LEFT JOIN ${screened_readings} USING (sensor_type)
GROUP BY ALL
