-- uses: active_agents, reported_days
WITH grid AS (
    SELECT role_id, unnest((SELECT list(date) FROM reported_days)) AS date FROM active_agents GROUP BY role_id
)
SELECT g.role_id, g.date,
    count(DISTINCT user_id) FILTER (a.date = g.date) AS agents_1d,
    count(DISTINCT user_id) FILTER (a.date > g.date - 7) AS agents_7d,
    count(DISTINCT user_id) AS agents_28d,
    coalesce(sum(journal_interactions), 0)::BIGINT AS interactions_28d
FROM grid g LEFT JOIN active_agents a ON a.role_id = g.role_id AND a.date BETWEEN g.date - 27 AND g.date
GROUP BY g.role_id, g.date
