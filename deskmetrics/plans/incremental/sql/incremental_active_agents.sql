-- uses: agent_entries, active_agents
WITH assigned AS (
    SELECT object_id, max(created_at) AS since
    FROM ticket_journal
    WHERE action_code IN (1, 3, 19, 30, 74) AND exported_at < '2024-07-01'
    GROUP BY ALL
),
earlier AS (
    SELECT e.created_at::DATE AS date, creator_id AS user_id, recipient_role_id AS role_id,
        count(DISTINCT (object_id, e.created_at)) AS old_count
    FROM agent_entries e JOIN assigned USING (object_id) JOIN tickets USING (object_id)
    WHERE exported_at < '2024-07-01' AND e.created_at >= since AND recipient_role_id IS NOT NULL
    GROUP BY ALL
)
SELECT date, user_id, role_id,
    CASE WHEN old_count IS NULL THEN 'insert' WHEN journal_interactions IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    old_count, journal_interactions AS new_count
FROM earlier FULL JOIN active_agents USING (date, user_id, role_id)
WHERE old_count IS DISTINCT FROM journal_interactions
