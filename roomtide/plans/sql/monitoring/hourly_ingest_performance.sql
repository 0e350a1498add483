SELECT date_trunc('hour', started_at) AS hour, count(DISTINCT run_id) AS runs, count(*) AS batches,
       count(*) FILTER (processing_time > 1) AS slow_batches,
       avg(processing_time) AS avg_processing_time, max(processing_time) AS max_processing_time,
       sum(batch_size)::BIGINT AS readings, sum(batch_size - error_count) / 3600 AS stored_per_second,
       if(readings > 0, 100 * sum(error_count) / readings, 0) AS error_rate
FROM batch_log
GROUP BY hour
