-- uses: agent_interactions
SELECT created_at::DATE AS date, creator_id AS user_id, count(*) AS interactions, count(DISTINCT object_id) AS tickets,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM agent_interactions
GROUP BY ALL
