-- The readings that were stored at most ten minutes after they were taken.
SELECT * FROM ${all_readings} WHERE coalesce(created_at, timestamp) <= timestamp + INTERVAL 10 MINUTE
