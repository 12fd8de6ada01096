-- uses: scheduled_tickets, service_week
-- For each ticket and each instant that can matter to it: the service minutes since a Monday long ago.
WITH instants AS (
    SELECT object_id, created_at AS instant FROM ticket_journal
    UNION
    SELECT object_id, unnest(
        [created_at, closed_at] || generate_series(TIMESTAMP '2021-10-01', TIMESTAMP '2024-10-01', INTERVAL 1 MONTH)
    )
    FROM tickets
),
wall_minutes AS (
    SELECT object_id, instant, profile_id,
        date_sub('minute', TIMESTAMP '1900-01-01', timezone(iana_id, timezone('UTC', instant))) AS wall_minute,
        wall_minute % 10080 AS minute
    FROM instants JOIN scheduled_tickets USING (object_id)
)
SELECT object_id, instant, in_service, weekly, wall_minute // 10080 * weekly + earlier AS reading
FROM wall_minutes JOIN service_week USING (profile_id, minute)
