-- uses: role_events
SELECT object_id, max(valid_from) AS valid_from, recipient_role_id AS role_id,
    last(e.role_id ORDER BY e.valid_from, e.role_id) FILTER (e.role_id IS NOT NULL) AS journal_role_id,
    journal_role_id IS NOT DISTINCT FROM recipient_role_id AS agrees
FROM tickets JOIN role_events e USING (object_id)
WHERE recipient_role_id IS NOT NULL
GROUP BY object_id, recipient_role_id
