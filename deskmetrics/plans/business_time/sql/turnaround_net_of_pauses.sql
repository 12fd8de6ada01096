-- uses: service_turnaround, service_clock
WITH pauses AS (
    SELECT p.object_id, min(greatest(p.created_at, t.created_at)) AS began_at,
        least(r.created_at, closed_at) AS ended_at
    FROM (SELECT * FROM ticket_journal WHERE action_code IN (82, 83)) p
    ASOF LEFT JOIN (SELECT * FROM ticket_journal WHERE action_code NOT IN (82, 83)) r
        ON p.object_id = r.object_id AND p.created_at < r.created_at
    JOIN tickets t ON t.object_id = p.object_id
    GROUP BY p.object_id, ended_at
    HAVING began_at < ended_at
)
SELECT ticket_id, service_minutes, count(began_at) AS pauses,
    coalesce(sum(greatest(b.reading - a.reading, 0)), 0)::BIGINT AS paused_minutes,
    service_minutes - paused_minutes AS net_minutes
FROM service_turnaround
JOIN tickets t USING (ticket_id)
LEFT JOIN pauses USING (object_id)
LEFT JOIN service_clock a ON a.object_id = t.object_id AND a.instant = began_at
LEFT JOIN service_clock b ON b.object_id = t.object_id AND b.instant = ended_at
GROUP BY ticket_id, service_minutes
