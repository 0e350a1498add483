-- Each broker message once, with its fields and the "error" that keeps it from being decoded.
WITH payloads AS (
    SELECT DISTINCT topic, partition_no, offset_no, received_at, try(decode(payload)) AS text FROM broker_messages
)
SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
               WHEN sensor_id IS NULL OR declared_type IS NULL OR NOT has_time_and_value THEN 'missing_field'
               WHEN timestamp IS NULL THEN 'bad_timestamp' END AS error
FROM ${parsed_payloads}
