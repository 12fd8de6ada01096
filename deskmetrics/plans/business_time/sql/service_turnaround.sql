-- uses: scheduled_tickets, service_clock
SELECT ticket_id, profile_id, greatest(b.reading - a.reading, 0) AS service_minutes
FROM scheduled_tickets t
JOIN service_clock a ON a.object_id = t.object_id AND a.instant = created_at
JOIN service_clock b ON b.object_id = t.object_id AND b.instant = closed_at
WHERE created_at >= '2021-10-01'
