-- The registry updates that fit the registry's columns, once each.
SELECT DISTINCT *
FROM sensor_updates
WHERE length(sensor_id) <= 50 AND length(type) <= 20 AND coalesce(length(location), 0) <= 100
