WITH last_hundred AS (
    SELECT *, min(started_at) OVER (PARTITION BY run_id) AS run_start
    FROM batch_log
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY batch_id DESC) <= 100
), runs AS (
    SELECT run_id, count(*) AS batch_count, sum(batch_size)::BIGINT AS total_readings,
           sum(error_count)::BIGINT AS error_count, avg(batch_size) AS avg_batch_size,
           avg(processing_time) AS avg_processing_time,
           epoch(max_by(started_at, batch_id) - min(run_start)) + max_by(processing_time, batch_id) AS uptime,
           epoch(max_by(started_at, batch_id) - min(started_at)) + max_by(processing_time, batch_id) AS span
    FROM last_hundred
    GROUP BY ALL
)
SELECT * EXCLUDE (uptime, span),
       if(total_readings > 0, 100 * error_count / total_readings, 0) AS error_rate,
       if(uptime > 0, total_readings / uptime, 0) AS readings_per_second,
       if(span > 0, total_readings / span, 0) AS recent_per_second
FROM runs
