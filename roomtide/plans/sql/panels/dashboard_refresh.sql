SELECT *,
       (SELECT count(*) FROM ${location_trends} WHERE sensor_type = 'temperature') AS temperature_trend_rows,
       (SELECT count(*) FROM ${location_trends} WHERE sensor_type = 'humidity') AS humidity_trend_rows,
       (SELECT count(*) FROM ${location_motion}) AS motion_trend_rows
FROM ${fleet_overview}
