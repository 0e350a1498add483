-- The rows of "payloads" with the top-level fields of their JSON "text".
-- DuckDB also accepts NaN, Infinity, trailing commas and repeated keys, so these are ruled out by hand.
WITH lenient AS (
    SELECT DISTINCT text, CASE WHEN json_valid(text) THEN text::JSON END AS document FROM payloads
), standard AS (
    SELECT text, document
    FROM lenient
    WHERE json_type(document) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
      AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(document))
), fields AS (
    SELECT text,
           CASE WHEN json_type(document, '$.sensor_id') = 'VARCHAR' THEN document ->> 'sensor_id' END AS sensor_id,
           CASE WHEN json_type(document, '$.type') = 'VARCHAR' THEN document ->> 'type' END AS declared_type,
           json_exists(document, '$.timestamp') AND json_exists(document, '$.value') AS has_time_and_value,
           json_type(document, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           json_type(document, '$.value') = 'BOOLEAN' AS is_boolean,
           document ->> 'value' AS value_text,
           regexp_extract(
               document ->> 'timestamp',
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['wall_clock', 'sign', 'hours', 'minutes']
           ) AS time
    FROM standard
)
SELECT payloads.*, fields.text IS NOT NULL AS well_formed, sensor_id, declared_type, has_time_and_value,
       CASE WHEN is_number THEN value_text::DOUBLE END AS number_value,
       CASE WHEN is_boolean THEN value_text = 'true' END AS boolean_value,
       CASE WHEN is_number THEN try_cast(value_text AS DECIMAL(5, 2)) END AS value,
       try_cast(time.wall_clock AS TIMESTAMP) - to_minutes(
           if(time.sign = '-', -1, 1) * (('0' || time.hours)::INT * 60 + ('0' || time.minutes)::INT)
       ) AS timestamp
FROM payloads LEFT JOIN fields ON payloads.text = fields.text
