-- The rows of "watched" with which a rule starts firing or is resolved.
-- An episode is numbered by the calm rows before it, so the calm row that ends it has its number too.
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT breaches) OVER (
        PARTITION BY subject ORDER BY timestamp, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS episode
    FROM watched
), timed AS (
    SELECT *, min(timestamp) OVER (PARTITION BY subject, episode) AS started_at FROM numbered
), firing AS (
    SELECT *
    FROM timed
    WHERE breaches AND timestamp >= started_at + duration
    QUALIFY row_number() OVER (PARTITION BY subject, episode ORDER BY timestamp, id) = 1
)
SELECT id, subject, 'firing' AS state, started_at, timestamp, value FROM firing
UNION ALL
SELECT id, subject, 'resolved', started_at, timestamp, value
FROM timed SEMI JOIN firing USING (subject, episode)
WHERE NOT breaches
