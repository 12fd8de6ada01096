-- uses: typed_tickets, ticket_levels, first_level_resolution, single_contact_resolution, ticket_turnaround
WITH included AS (
    SELECT 'first_level_resolution' AS kpi, ticket_id FROM first_level_resolution
    UNION ALL
    SELECT 'single_contact_resolution', ticket_id FROM single_contact_resolution
    UNION ALL
    SELECT 'ticket_turnaround', ticket_id FROM ticket_turnaround
),
outcomes AS (
    SELECT kpi,
        CASE
            WHEN included.ticket_id IS NOT NULL THEN 'included'
            WHEN created_at < '2021-10-01' THEN 'too_old'
            WHEN kpi = 'ticket_turnaround' THEN CASE
                WHEN closed_at IS NULL THEN 'not_closed'
                WHEN sla_id IS NULL THEN 'no_sla'
                WHEN object_id NOT IN (SELECT object_id FROM ticket_levels) THEN 'no_level'
                ELSE 'no_days'
            END
            WHEN object_id NOT IN (SELECT object_id FROM typed_tickets) THEN 'untyped'
            WHEN object_id NOT IN (SELECT object_id FROM ticket_state) THEN 'no_state'
            WHEN kpi = 'first_level_resolution' THEN 'no_relevant_role'
            ELSE 'no_participant'
        END AS outcome
    FROM (
        SELECT *, unnest(['first_level_resolution', 'single_contact_resolution', 'ticket_turnaround']) AS kpi
        FROM tickets
    )
    LEFT JOIN included USING (kpi, ticket_id)
)
SELECT kpi, outcome, count(*) AS tickets FROM outcomes GROUP BY ALL
