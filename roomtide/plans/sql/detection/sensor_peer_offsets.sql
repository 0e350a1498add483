WITH means AS (
    SELECT sensor_type, sensor_id, location, date_trunc('hour', timestamp) AS hour, avg(value) AS mean
    FROM ${climate_readings} JOIN ${rooms} USING (sensor_id)
    WHERE plausible
    GROUP BY ALL
), compared AS (
    SELECT sensor_type, own.sensor_id, location, hour, avg(own.mean - peer.mean) AS difference
    FROM means AS own JOIN means AS peer USING (sensor_type, location, hour)
    WHERE own.sensor_id <> peer.sensor_id
    GROUP BY ALL
)
SELECT sensor_type, sensor_id, location, count(*) AS compared_hours,
       if(abs(avg(difference)) < 1e-9, 0, avg(difference)) AS mean_offset,
       if(avg(abs(difference)) < 1e-9, 0, avg(abs(difference))) AS mean_abs_offset
FROM compared
GROUP BY ALL
