-- uses: ticket_turnaround, service_turnaround
SELECT profile_id, count(*) AS tickets, count(*) FILTER (net_turnaround_hours > hours) AS overstated,
    count(*) FILTER (net_turnaround_hours < hours) AS understated,
    sum(net_turnaround_hours)::DOUBLE AS reported_hours, sum(hours)::DOUBLE AS service_hours
FROM (SELECT *, (service_minutes / 60)::DECIMAL(10, 2) AS hours FROM service_turnaround)
JOIN ticket_turnaround USING (ticket_id)
GROUP BY profile_id
