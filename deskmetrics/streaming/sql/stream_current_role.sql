-- uses: role_events
SELECT object_id, role_id, valid_from AS assigned_at,
    (SELECT last(e.role_id ORDER BY e.valid_from, e.role_id) FROM role_events e
        WHERE e.object_id = c.object_id AND e.role_id <> c.role_id) AS previous_role_id,
    EXISTS (
        FROM ticket_journal j WHERE j.object_id = c.object_id AND action_code = 8 AND created_at >= valid_from
    ) AS is_closed
FROM (
    SELECT DISTINCT ON (object_id) * FROM role_events WHERE role_id IS NOT NULL ORDER BY valid_from DESC, role_id DESC
) c
