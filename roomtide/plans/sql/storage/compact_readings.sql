SELECT sensor_type, id, sensor_id, timestamp, first_value(id) OVER repeats AS kept_id,
       level <> first_value(level) OVER repeats AS conflicting
FROM ${all_readings}
WHERE sensor_id IS NOT NULL
WINDOW repeats AS (PARTITION BY sensor_type, sensor_id, timestamp ORDER BY id DESC)
QUALIFY id <> kept_id
