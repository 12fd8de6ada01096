-- uses: latest_ticket_snapshot, first_level_resolution, single_contact_resolution, ticket_turnaround
-- uses: participating_roles, extract_dimensions
WITH timelines AS (
    SELECT object_id, list(coalesce(name, role_id) ORDER BY since, role_id) AS roles
    FROM (SELECT object_id, role_id, min(valid_from) AS since FROM participating_roles GROUP BY ALL)
    LEFT JOIN extract_dimensions ON dimension = 'role' AND member_id = role_id
    WHERE role_id IS NOT NULL
    GROUP BY ALL
)
SELECT id, ticket_number, initiator_company, category, is_fls_resolution, is_escalated, is_single_contact_resolution,
    net_turnaround_hours, coalesce(roles, []) AS roles
FROM latest_ticket_snapshot
LEFT JOIN first_level_resolution f ON f.ticket_id = id
LEFT JOIN single_contact_resolution s ON s.ticket_id = id
LEFT JOIN ticket_turnaround t ON t.ticket_id = id
LEFT JOIN timelines ON object_id = lower(sys_object_id)
