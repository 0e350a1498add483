SELECT batch_id, max(received_at) AS received_at, count(*) AS batch_size,
       count(*) FILTER (outcome = 'stored') AS processed, count(*) FILTER (outcome <> 'stored') AS error_count
FROM ${screened_readings}
GROUP BY ALL
