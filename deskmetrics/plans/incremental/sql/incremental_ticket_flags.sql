-- uses: relevant_entries, first_level_resolution
WITH states AS (
    SELECT object_id, delivery, first(is_fls ORDER BY created_at, role_id) AS started,
        started * (1 - min(is_fls)) AS escalated
    FROM relevant_entries
    JOIN (VALUES (1, DATE '2024-01-01'), (2, DATE '2024-07-01'), (3, DATE 'infinity')) AS deliveries(delivery, cutoff)
        ON exported_at < cutoff
    GROUP BY object_id, delivery
),
changes AS (
    SELECT * FROM states
    QUALIFY started + escalated
        IS DISTINCT FROM lag(started + escalated) OVER (PARTITION BY object_id ORDER BY delivery)
)
SELECT f.*, max(delivery) AS changed_in
FROM first_level_resolution f JOIN tickets USING (ticket_id) JOIN changes USING (object_id)
GROUP BY ALL
