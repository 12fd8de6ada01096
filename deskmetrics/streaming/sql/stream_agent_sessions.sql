-- uses: agent_interactions
WITH marked AS (
    SELECT *,
        created_at > lag(created_at) OVER (PARTITION BY creator_id ORDER BY created_at) + INTERVAL 30 MINUTE
            AS after_gap
    FROM agent_interactions
)
SELECT creator_id AS user_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS interactions,
    count(DISTINCT object_id) AS tickets
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY creator_id ORDER BY created_at) AS session_no FROM marked
)
GROUP BY creator_id, session_no
