-- uses: typed_tickets, relevant_entries
WITH reports AS (
    SELECT day::DATE AS report_date
    FROM generate_series(DATE '2023-11-01', DATE '2024-10-01', INTERVAL 1 MONTH) AS d(day)
),
flags AS (
    SELECT report_date, ticket_id, first(is_fls ORDER BY e.created_at, role_id) = 1 AS started,
        min(is_fls) = 0 AS left_it
    FROM typed_tickets t
    JOIN ticket_state USING (object_id)
    JOIN relevant_entries e USING (object_id)
    JOIN reports ON greatest(t.created_at, e.created_at, exported_at) < report_date
        AND t.created_at >= report_date - INTERVAL 3 YEAR
    GROUP BY ALL
)
SELECT report_date, count(ticket_id) AS tickets, count(*) FILTER (started) AS fls_started,
    count(*) FILTER (started AND left_it) AS escalated, escalated / nullif(fls_started, 0) AS escalation_rate
FROM reports LEFT JOIN flags USING (report_date)
GROUP BY report_date
