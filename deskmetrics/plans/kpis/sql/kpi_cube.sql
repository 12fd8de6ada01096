-- uses: ticket_kpi_fact
SELECT grouping(month, ticket_type, channel, priority)::INTEGER AS rolled_up, month, ticket_type, channel, priority,
    count(*) AS tickets,
    avg(is_fls_resolution) FILTER (is_created_for_fls = 1 AND is_closed = 1) AS resolution_rate,
    avg(is_escalated) FILTER (is_created_for_fls = 1) AS escalation_rate,
    avg(is_single_contact_resolution) FILTER (is_closed = 1) AS single_contact_rate,
    avg(net_turnaround_hours) AS mean_hours
FROM ticket_kpi_fact
GROUP BY CUBE (month, ticket_type, channel, priority)
HAVING count(*) > 0
