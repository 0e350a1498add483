-- The sensors whose location is known.
SELECT sensor_id, location FROM sensors WHERE location IS NOT NULL
