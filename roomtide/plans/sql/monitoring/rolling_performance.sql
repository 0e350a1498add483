SELECT batch_id, run_id, count(*) OVER frame AS batch_count, avg(processing_time) OVER frame AS avg_processing_time,
       avg(batch_size) OVER frame AS avg_batch_size, (sum(error_count) OVER frame)::BIGINT AS error_count,
       if(elapsed_seconds > 0, sum(batch_size) OVER frame / elapsed_seconds, 0) AS readings_per_second
FROM batch_log JOIN ${cumulative_throughput} USING (batch_id, run_id)
WINDOW frame AS (PARTITION BY run_id ORDER BY batch_id ROWS 99 PRECEDING)
