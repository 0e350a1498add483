SELECT sensor_type AS measurement, sensor_id, epoch_us(timestamp) AS time_us, number_value, boolean_value
FROM ${decode_messages}
WHERE (isfinite(number_value) OR boolean_value IS NOT NULL)
  AND regexp_full_match(sensor_type, '[^\\\p{Cc}]+') AND regexp_full_match(sensor_id, '[^\\\p{Cc}]+')
