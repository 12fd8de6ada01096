-- uses: latest_ticket_snapshot
SELECT id, 'differs' AS finding, closed_date IS DISTINCT FROM timezone('UTC', closed_at) AS closed_differs,
    lower(recipient_role_value) IS DISTINCT FROM recipient_role_id AS role_differs,
    state_value IS DISTINCT FROM state_code AS state_differs
FROM latest_ticket_snapshot JOIN tickets ON id = ticket_id LEFT JOIN ticket_state USING (object_id)
WHERE closed_differs OR role_differs OR state_differs
UNION ALL BY NAME
SELECT id, 'unknown_ticket' AS finding FROM latest_ticket_snapshot ANTI JOIN tickets ON id = ticket_id
UNION ALL BY NAME
SELECT ticket_id AS id, 'not_extracted' AS finding
FROM tickets ANTI JOIN latest_ticket_snapshot s ON s.id = ticket_id
WHERE closed_at IS NULL
