-- uses: recent_typed_tickets
WITH ages AS (
    SELECT priority, date_sub('day', created_at, least(closed_at, '2024-10-01'))::INTEGER AS age_days,
        count(*) FILTER (closed_at < '2024-10-01') AS closed, count(*) - closed AS censored
    FROM recent_typed_tickets
    WHERE created_at < '2024-10-01' AND (closed_at IS NULL OR closed_at >= created_at)
    GROUP BY priority, age_days
),
risks AS (
    SELECT priority, age_days,
        (sum(closed + censored) OVER (PARTITION BY priority ORDER BY age_days DESC))::BIGINT AS at_risk,
        closed, censored
    FROM ages
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY priority ORDER BY age_days) AS still_open FROM risks
