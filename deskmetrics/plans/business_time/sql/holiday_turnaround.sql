-- uses: scheduled_tickets, service_week, service_turnaround
WITH off_minutes AS (
    SELECT DISTINCT profile_id, date, date + to_minutes(minute % 1440) AS wall_minute
    FROM holidays JOIN service_week USING (profile_id)
    WHERE in_service AND minute // 1440 = isodow(date) - 1
)
SELECT ticket_id, t.profile_id, service_minutes, count(DISTINCT date) AS holiday_days, count(date) AS holiday_minutes,
    service_minutes - count(date) AS net_minutes
FROM service_turnaround t
JOIN scheduled_tickets USING (ticket_id)
LEFT JOIN off_minutes o ON o.profile_id = t.profile_id
    AND wall_minute >= date_trunc('minute', start_local) AND wall_minute < date_trunc('minute', end_local)
GROUP BY ticket_id, t.profile_id, service_minutes
