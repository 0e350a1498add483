WITH windowed AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start FROM ${punctual_readings})
SELECT * FROM ${metrics_of_windows}
