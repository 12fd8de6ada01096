-- uses: typed_tickets, reported_days
WITH spans AS (
    SELECT priority, created_at::DATE AS first_day, IF(closed_at < created_at, created_at, closed_at)::DATE AS last_day,
        unnest((SELECT list(date) FROM reported_days)) AS date
    FROM typed_tickets
)
SELECT priority, date, count(*) FILTER (first_day = date) AS opened, count(*) FILTER (last_day = date) AS closed,
    count(*) FILTER (first_day <= date AND coalesce(last_day > date, true)) AS backlog
FROM spans
GROUP BY ALL
