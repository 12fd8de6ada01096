-- uses: recent_typed_tickets, agent_interactions, single_contact_resolution
WITH closings AS (
    SELECT object_id, count(DISTINCT created_at) AS closings, min(created_at) AS first_closed_at,
        max(created_at) AS last_closed_at
    FROM ticket_journal
    WHERE action_code = 8
    GROUP BY object_id
)
SELECT ticket_id, closings, first_closed_at, last_closed_at,
    (SELECT count(*) FROM agent_interactions i WHERE i.object_id = c.object_id AND i.created_at > first_closed_at)
        AS interactions_after,
    is_single_contact_resolution
FROM recent_typed_tickets JOIN closings c USING (object_id) LEFT JOIN single_contact_resolution USING (ticket_id)
WHERE closings >= 2
