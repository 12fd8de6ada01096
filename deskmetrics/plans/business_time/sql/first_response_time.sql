-- uses: recent_typed_tickets, agent_interactions, service_clock
WITH responses AS (
    SELECT DISTINCT ON (ticket_id) t.*, i.created_at AS responded_at, creator_id AS user_id
    FROM recent_typed_tickets t
    LEFT JOIN agent_interactions i ON i.object_id = t.object_id AND i.created_at >= t.created_at
    ORDER BY responded_at, user_id
)
SELECT ticket_id, responded_at, user_id, date_sub('second', created_at, responded_at) AS wait_seconds,
    IF(b.reading < a.reading, 0, b.reading - a.reading) AS service_minutes
FROM responses r
LEFT JOIN service_clock a ON a.object_id = r.object_id AND a.instant = created_at
LEFT JOIN service_clock b ON b.object_id = r.object_id AND b.instant = responded_at
