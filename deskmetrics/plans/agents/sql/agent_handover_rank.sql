-- uses: agent_handovers
WITH RECURSIVE
nodes AS (SELECT from_user_id AS user_id FROM agent_handovers UNION SELECT to_user_id FROM agent_handovers),
shares AS (
    SELECT from_user_id, to_user_id, handovers / sum(handovers) OVER (PARTITION BY from_user_id) AS share
    FROM agent_handovers
    UNION ALL
    SELECT user_id, unnest((SELECT list(user_id) FROM nodes)), 1 / (SELECT count(*) FROM nodes)
    FROM nodes ANTI JOIN agent_handovers ON user_id = from_user_id
    UNION ALL
    SELECT user_id, user_id, 0 FROM nodes
),
scores AS (
    SELECT 0 AS iteration, user_id, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, to_user_id, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * share)
    FROM scores JOIN shares ON user_id = from_user_id
    WHERE iteration < 20
    GROUP BY iteration, to_user_id
)
SELECT user_id, score FROM scores WHERE iteration = 20
