-- uses: active_agents_full_history
SELECT month, role_id, (row_number() OVER (team ORDER BY interactions DESC, user_id))::INTEGER AS place, user_id,
    interactions, interactions / sum(interactions) OVER team AS share
FROM (
    SELECT date_trunc('month', date)::DATE AS month, role_id, user_id, sum(journal_interactions)::BIGINT AS interactions
    FROM active_agents_full_history
    GROUP BY ALL
)
WINDOW team AS (PARTITION BY month, role_id)
QUALIFY place <= 3
