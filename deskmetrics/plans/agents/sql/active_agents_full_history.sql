-- uses: agent_interactions, role_events
WITH named AS (
    SELECT object_id, valid_from, max(role_id) AS role_id FROM role_events WHERE role_id IS NOT NULL GROUP BY ALL
),
roles AS (
    SELECT * FROM named
    UNION ALL
    SELECT object_id, created_at, recipient_role_id FROM tickets ANTI JOIN named USING (object_id)
)
SELECT created_at::DATE AS date, creator_id AS user_id, role_id, count(*) AS journal_interactions
FROM agent_interactions i ASOF JOIN roles r ON i.object_id = r.object_id AND created_at >= valid_from
WHERE role_id IS NOT NULL
GROUP BY ALL
