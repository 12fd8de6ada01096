-- uses: role_intervals, reported_days
WITH changes AS (
    SELECT role_id, valid_from AS instant, 1 AS change FROM role_intervals
    UNION ALL
    SELECT role_id, valid_to, -1 FROM role_intervals WHERE valid_to IS NOT NULL
    UNION ALL
    SELECT role_id, unnest((SELECT list(date::TIMESTAMP) FROM reported_days)), 0 FROM role_intervals GROUP BY role_id
),
levels AS (
    SELECT role_id, instant, (sum(change) OVER (PARTITION BY role_id ORDER BY instant))::BIGINT AS held FROM changes
)
SELECT role_id, date, arg_min(held, instant) AS held_at_start, max(held) AS peak_held
FROM levels JOIN reported_days ON date = instant::DATE
GROUP BY ALL
