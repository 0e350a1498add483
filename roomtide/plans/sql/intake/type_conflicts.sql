SELECT sensor_id, topic, declared_type,
       CASE WHEN contains(sensor_id, 'temp_sensor') THEN 'temperature'
            WHEN contains(sensor_id, 'humidity_sensor') THEN 'humidity'
            WHEN contains(sensor_id, 'motion_sensor') THEN 'motion' END AS id_type,
       CASE topic WHEN 'temperature_data' THEN 'temperature'
                  WHEN 'humidity_data' THEN 'humidity'
                  WHEN 'motion_data' THEN 'motion' END AS topic_type,
       sensors.type AS registry_type,
       count(*) AS messages
FROM ${parsed_messages} LEFT JOIN sensors USING (sensor_id)
WHERE error IS NULL
GROUP BY ALL
HAVING id_type <> declared_type OR topic_type <> declared_type OR registry_type <> declared_type
