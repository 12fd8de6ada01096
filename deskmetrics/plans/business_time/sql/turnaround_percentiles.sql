-- uses: ticket_turnaround
SELECT sla_id, priority, len(hours) AS tickets, list_avg(hours) AS mean_hours,
    hours[(len(hours) * 50 + 99) // 100] AS p50_hours,
    hours[(len(hours) * 90 + 99) // 100] AS p90_hours,
    hours[(len(hours) * 99 + 99) // 100] AS p99_hours
FROM (
    SELECT sla_id, priority, list_sort(list(net_turnaround_hours)) AS hours
    FROM ticket_turnaround JOIN tickets USING (ticket_id)
    GROUP BY ALL
)
