SELECT sensor_type, sensor_id, min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value,
       avg(value) AS avg_value, coalesce(stddev_samp(value), 0) AS std_dev, count(*) AS reading_count,
       TIMESTAMP '2025-02-28 18:25:00' AS window_start, TIMESTAMP '2025-02-28 18:30:00' AS window_end
FROM ${climate_readings}
WHERE timestamp >= window_start AND timestamp < window_end
GROUP BY ALL
