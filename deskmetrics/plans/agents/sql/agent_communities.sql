-- uses: agent_handovers
WITH RECURSIVE
neighbours AS (
    SELECT voter, target, sum(handovers) AS weight
    FROM (
        SELECT from_user_id AS voter, to_user_id AS target, handovers FROM agent_handovers
        UNION ALL
        SELECT to_user_id, from_user_id, handovers FROM agent_handovers
    )
    GROUP BY ALL
),
voters AS (SELECT * FROM neighbours UNION ALL SELECT voter, voter, max(weight) FROM neighbours GROUP BY voter),
labelled AS (
    SELECT DISTINCT 0 AS iteration, voter AS user_id, voter AS label FROM voters
    UNION ALL
    SELECT iteration + 1, target, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT iteration, target, label, sum(weight) AS votes FROM labelled JOIN voters ON user_id = voter GROUP BY ALL
    )
    WHERE iteration < 10
    GROUP BY iteration, target
)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labelled
WHERE iteration = 10
