SELECT sensor_type, sensor_id, timestamp::DATE AS day, count(*) AS reading_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       coalesce(stddev_samp(value), 0) AS std_dev,
       max(CASE WHEN created_at >= TIMESTAMP '2025-02-28' THEN 3
                WHEN created_at >= TIMESTAMP '2025-02-27' THEN 2 ELSE 1 END) AS last_load
FROM ${climate_readings}
GROUP BY ALL
