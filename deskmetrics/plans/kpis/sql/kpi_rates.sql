-- uses: first_level_resolution, single_contact_resolution
SELECT date_trunc('month', created_at)::DATE AS month,
    count(*) FILTER (is_created_for_fls = 1) AS fls_started,
    count(*) FILTER (is_created_for_fls = 1 AND f.is_closed = 1) AS fls_closed,
    count(*) FILTER (is_fls_resolution = 1) AS fls_resolved,
    count(*) FILTER (is_escalated = 1) AS escalated,
    count(*) FILTER (s.is_closed = 1) AS contact_closed,
    count(*) FILTER (is_single_contact_resolution = 1) AS single_contact,
    fls_resolved / nullif(fls_closed, 0) AS resolution_rate,
    escalated / nullif(fls_started, 0) AS escalation_rate,
    single_contact / nullif(contact_closed, 0) AS single_contact_rate
FROM first_level_resolution f FULL JOIN single_contact_resolution s USING (ticket_id) JOIN tickets USING (ticket_id)
GROUP BY month
