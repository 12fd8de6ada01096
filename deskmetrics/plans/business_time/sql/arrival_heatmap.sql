-- uses: scheduled_tickets, service_clock
SELECT profile_id, isodow(start_local)::INTEGER AS weekday, hour(start_local)::INTEGER AS hour, count(*) AS tickets,
    count(*) FILTER (NOT in_service) AS outside_service
FROM scheduled_tickets t JOIN service_clock c ON c.object_id = t.object_id AND c.instant = created_at
WHERE created_at >= '2021-10-01'
GROUP BY ALL
