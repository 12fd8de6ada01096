-- uses: agent_interactions
SELECT from_user_id, creator_id AS to_user_id, count(*) AS handovers, count(DISTINCT object_id) AS tickets,
    max(created_at) AS last_at
FROM (
    SELECT *, lag(creator_id) OVER (PARTITION BY object_id ORDER BY created_at, creator_id) AS from_user_id
    FROM agent_interactions
)
WHERE from_user_id <> creator_id
GROUP BY ALL
