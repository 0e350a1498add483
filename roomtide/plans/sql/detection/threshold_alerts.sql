SELECT sensor_type, id, sensor_id, timestamp, value, sensor_type || if(value < low_limit, '_low', '_high') AS alert,
       if(value < low_limit, low_limit, high_limit) AS threshold
FROM ${climate_readings}
WHERE value NOT BETWEEN low_limit AND high_limit
