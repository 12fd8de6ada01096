-- uses: role_events
SELECT * FROM role_events
UNION
SELECT object_id, coalesce(closed_at, '2024-10-01'), recipient_role_id FROM tickets WHERE recipient_role_id IS NOT NULL
ORDER BY object_id, valid_from
