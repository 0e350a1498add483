SELECT count(*) AS total_sensors, count(detected) AS motion_sensors, count(*) FILTER (detected) AS active_motion,
       avg(value) FILTER (sensor_type = 'temperature') AS avg_temperature,
       avg(value) FILTER (sensor_type = 'humidity') AS avg_humidity
FROM ${latest_readings}
