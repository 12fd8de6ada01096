-- uses: typed_tickets
SELECT DISTINCT * EXCLUDE (payload)
FROM ticket_journal SEMI JOIN typed_tickets USING (object_id)
WHERE creator_id IS NOT NULL AND created_at >= '2021-10-01'
    AND action_code IN (4, 7, 8, 9, 11, 33, 34, 66, 67, 68, 69, 82, 83, 84)
