SELECT received_at::DATE AS day, outcome AS reason, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       min(reading_id) AS first_reading_id
FROM ${screened_readings}
WHERE outcome <> 'stored'
GROUP BY ALL
