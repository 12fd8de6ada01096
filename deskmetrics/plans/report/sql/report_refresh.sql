-- uses: participating_roles, active_agents, first_level_resolution
-- uses: single_contact_resolution, ticket_turnaround, ticket_activities
SELECT dataset, row_count, coalesce(total, 0)::BIGINT AS control_total, TIMESTAMP '2024-10-01' AS as_of
FROM (
    SELECT 'participating_roles' AS dataset, count(*) AS row_count, count(role_id) AS total FROM participating_roles
    UNION ALL
    SELECT 'active_agents', count(*), sum(journal_interactions) FROM active_agents
    UNION ALL
    SELECT 'first_level_resolution', count(*), sum(is_escalated) FROM first_level_resolution
    UNION ALL
    SELECT 'single_contact_resolution', count(*), sum(is_single_contact_resolution) FROM single_contact_resolution
    UNION ALL
    SELECT 'ticket_turnaround', count(*), sum(net_turnaround_days) FROM ticket_turnaround
    UNION ALL
    SELECT 'ticket_activities', count(*), count(*) - count(closed_date) FROM ticket_activities
)
