WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ticket_id) - 1 AS number,
        greatest(created_at, closed_at, last_entry) AS changed_at
    FROM tickets
    LEFT JOIN (SELECT object_id, max(created_at) AS last_entry FROM ticket_journal GROUP BY ALL) USING (object_id)
    WHERE closed_at IS NULL OR changed_at >= '2021-10-01' AND changed_at < '2024-10-01'
)
SELECT (number // 10000)::INTEGER AS page_no, (number % 10000)::INTEGER AS position, ticket_id AS id,
    strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f0+00:00') AS created_date,
    strftime(closed_at, '%Y-%m-%dT%H:%M:%S.%f0+00:00') AS closed_date,
    strftime(changed_at, '%Y-%m-%dT%H:%M:%S.%f0+00:00') AS last_change_date
FROM numbered
