-- uses: first_level_resolution, single_contact_resolution, ticket_turnaround
WITH creations AS (
    SELECT object_id, first(action_code ORDER BY created_at, entry_id) AS action_code
    FROM ticket_journal
    WHERE action_code IN (1, 18, 19)
    GROUP BY object_id
)
SELECT ticket_id, date_trunc('month', created_at)::DATE AS month,
    CASE
        WHEN type_incident IS NOT NULL THEN 'incident'
        WHEN type_service_request IS NOT NULL THEN 'service_request'
        WHEN type_ticket IS NOT NULL THEN 'ticket'
        ELSE 'untyped'
    END AS ticket_type,
    CASE action_code WHEN 1 THEN 'desk' WHEN 18 THEN 'mail' WHEN 19 THEN 'portal' ELSE 'unknown' END AS channel,
    priority, sla_id, recipient_role_id, (state_code IS NOT DISTINCT FROM 204)::INTEGER AS is_closed,
    is_created_for_fls, is_fls_resolution, is_escalated, is_single_contact_resolution,
    net_turnaround_hours, net_turnaround_days
FROM tickets
LEFT JOIN creations USING (object_id)
LEFT JOIN ticket_state USING (object_id)
LEFT JOIN first_level_resolution USING (ticket_id)
LEFT JOIN single_contact_resolution USING (ticket_id)
LEFT JOIN ticket_turnaround USING (ticket_id)
WHERE created_at >= '2021-10-01'
