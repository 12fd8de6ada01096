SELECT DISTINCT ON (f.entry_id) f.entry_id, f.object_id, f.created_at AS forwarded_at, a.created_at AS accepted_at,
    a.creator_id AS accepted_by
FROM ticket_journal f
LEFT JOIN ticket_journal a
    ON a.object_id = f.object_id AND a.action_code = 7
        AND a.created_at BETWEEN f.created_at AND f.created_at + INTERVAL 4 HOUR
WHERE f.action_code IN (2, 3, 30)
ORDER BY a.created_at, a.entry_id
