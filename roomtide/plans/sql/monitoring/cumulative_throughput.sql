SELECT batch_id, run_id,
       (sum(batch_size - error_count) OVER (PARTITION BY run_id ORDER BY batch_id))::BIGINT AS total_processed,
       epoch(started_at - min(started_at) OVER (PARTITION BY run_id)) + processing_time AS elapsed_seconds,
       if(elapsed_seconds > 0, total_processed / elapsed_seconds, 0) AS readings_per_second
FROM batch_log
