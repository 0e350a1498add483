SELECT sensor_id, location, if(detected, 'Active', 'Inactive') AS status, strftime(timestamp, '%H:%M:%S') AS last_time
FROM ${latest_readings}
WHERE sensor_type = 'motion'
