-- uses: ticket_activities
WITH mentions AS (
    SELECT lower(id) AS id, refresh_timestamp_utc AS seen,
        unnest(['sla', 'category', 'role', 'role', 'user', 'user', 'user']) AS dimension,
        unnest([sla, category, recipient_role, ud_solution_time_escalated_in_role,
                creator, initiator, recipient]) AS shown,
        unnest([sla_value, category_value, recipient_role_value, ud_solution_time_escalated_in_role_value,
                creator_value, initiator_value, recipient_value]) AS twin
    FROM ticket_activities
)
SELECT dimension, lower(trim(twin, ' ')) AS member_id,
    first(trim(shown, ' ') ORDER BY seen DESC, trim(shown, ' ')) FILTER (trim(shown, ' ') <> '') AS name,
    min(seen) AS first_seen, max(seen) AS last_seen, count(DISTINCT id) AS tickets
FROM mentions
WHERE trim(twin, ' ') <> ''
GROUP BY ALL
