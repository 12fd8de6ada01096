-- uses: scheduled_tickets, service_week, service_clock
WITH targets AS (
    SELECT ticket_id, profile_id,
        CASE priority WHEN 1 THEN 240 WHEN 2 THEN 480 WHEN 3 THEN 1440 ELSE 2400 END AS target_minutes,
        (a.reading + target_minutes - 1) // nullif(a.weekly, 0) AS week,
        (a.reading + target_minutes - 1) % nullif(a.weekly, 0) AS earlier,
        b.reading - a.reading > target_minutes AS breached
    FROM scheduled_tickets t
    JOIN service_clock a ON a.object_id = t.object_id AND a.instant = created_at
    JOIN service_clock b ON b.object_id = t.object_id AND b.instant = coalesce(closed_at, '2024-10-01')
    WHERE created_at >= '2021-10-01'
)
SELECT ticket_id, target_minutes, TIMESTAMP '1900-01-01' + to_minutes(week * 10080 + minute + 1) AS due_local, breached
FROM targets LEFT JOIN (SELECT * FROM service_week WHERE in_service) USING (profile_id, earlier)
