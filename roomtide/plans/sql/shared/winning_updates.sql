-- Each sensor's latest valid update, and the time of its earliest.
SELECT *, min(submitted_at) OVER (PARTITION BY sensor_id) AS first_submitted_at
FROM ${valid_updates}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY submitted_at DESC, update_id DESC) = 1
