-- Cutting to nine places first makes a half of what is one but for floating-point noise.
WITH billionths AS (
    SELECT location, round(avg(activity_rate) * 1e9)::BIGINT AS avg_rate,
           round(max(activity_rate) * 1e9)::BIGINT AS max_rate, round(min(activity_rate) * 1e9)::BIGINT AS min_rate
    FROM ${location_motion}
    WHERE location IS NOT NULL
    GROUP BY ALL
)
SELECT location, round_even(COLUMNS('_rate$') / 1e7, 0) / 100 FROM billionths
