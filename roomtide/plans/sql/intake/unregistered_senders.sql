WITH senders AS (
    SELECT sensor_id, count(*) AS messages, min(received_at) AS first_received, max(received_at) AS last_received
    FROM ${parsed_messages}
    WHERE error IS NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors)
    GROUP BY ALL
)
SELECT *, (
    SELECT min(sensors.sensor_id)
    FROM sensors
    WHERE translate(trim(sensors.sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(senders.sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
) AS likely_sensor_id
FROM senders
