WITH paired AS (
    SELECT location, date_trunc('hour', timestamp) AS hour,
           avg(value) FILTER (sensor_type = 'temperature') AS temperature,
           avg(value) FILTER (sensor_type = 'humidity') AS humidity
    FROM ${climate_readings} JOIN ${rooms} USING (sensor_id)
    WHERE plausible
    GROUP BY ALL
    HAVING temperature IS NOT NULL AND humidity IS NOT NULL
)
SELECT location, count(*) AS paired_hours, avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       if(min(temperature) < max(temperature) AND min(humidity) < max(humidity), corr(temperature, humidity), NULL)
           AS correlation
FROM paired
GROUP BY location
HAVING paired_hours >= 12
