SELECT sensor_type, strftime(timestamp, '%Y-%m') AS month, count(*) AS row_count,
       sum(level)::DECIMAL(20, 2) AS value_sum, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ${all_readings}
GROUP BY ALL
