SELECT sensor_type, id, sensor_id, timestamp, value,
       row_number() OVER (sensor_day ORDER BY timestamp, id) = 1 AS is_first,
       row_number() OVER (sensor_day ORDER BY timestamp DESC, id DESC) = 1 AS is_last,
       row_number() OVER (sensor_day ORDER BY value, timestamp, id) = 1 AS is_min,
       row_number() OVER (sensor_day ORDER BY value DESC, timestamp, id) = 1 AS is_max
FROM ${climate_readings}
WHERE sensor_id IS NOT NULL
WINDOW sensor_day AS (PARTITION BY sensor_type, sensor_id, timestamp::DATE)
QUALIFY is_first OR is_last OR is_min OR is_max
