-- uses: latest_ticket_snapshot
SELECT nullif(lower(trim(initiator_company, ' ')), '') AS company, lower(sla_value) AS sla_id, count(*) AS tickets,
    count(*) FILTER (reaction_time_escalated) AS reaction_breaches,
    count(*) FILTER (solution_time_escalated) AS solution_breaches,
    reaction_breaches / nullif(count(reaction_time_escalated), 0) AS reaction_breach_rate,
    solution_breaches / nullif(count(solution_time_escalated), 0) AS solution_breach_rate,
    count(*) FILTER (closed_date IS NULL AND solution_point < TIMESTAMPTZ '2024-10-01 00:00:00+00') AS open_overdue
FROM latest_ticket_snapshot
WHERE sla_value IS NOT NULL
GROUP BY company, sla_id
