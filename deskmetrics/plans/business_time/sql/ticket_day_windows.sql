-- uses: ticket_levels
WITH hours AS (
    SELECT object_id, weekday, min(start_minute) % 1440 AS opens, max(end_minute) % 1440 AS closes
    FROM shifts
    WHERE start_minute + end_minute IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT *, epoch(start_local::TIME) / 60 AS start_time, epoch(end_local::TIME) / 60 AS end_time,
        unnest(generate_series(start_local::DATE, end_local::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM ticket_levels
    WHERE created_at >= '2021-10-01'
)
SELECT ticket_id, profile_id, date, count(*)::INTEGER AS levels,
    IF(date > start_local::DATE OR coalesce(opens > start_time, true), opens, floor(least(closes, start_time)))::INTEGER
        AS effective_start,
    IF(date < end_local::DATE OR coalesce(closes < end_time, true), closes, floor(greatest(opens, end_time)))::INTEGER
        AS effective_end
FROM days LEFT JOIN hours ON hours.object_id = profile_object_id AND hours.weekday = isodow(date)
WHERE year(date) BETWEEN 2010 AND 2099
GROUP BY ALL
