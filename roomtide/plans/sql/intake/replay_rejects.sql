SELECT reading_id, sensor_type, sensor_id, timestamp, value, boolean_value AS detected
FROM ${screened_readings}
WHERE outcome = 'unregistered' AND sensor_id IN (SELECT sensor_id FROM ${valid_updates})
