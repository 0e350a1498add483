SELECT sensor_type, sensor_id, id, timestamp, value, detected, location
FROM ${all_readings} JOIN sensors USING (sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_type, sensor_id ORDER BY timestamp DESC, id DESC) = 1
