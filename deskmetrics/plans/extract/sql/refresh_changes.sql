-- uses: ticket_activities
WITH pairs AS (
    SELECT run_id,
        lag(run_id) OVER (PARTITION BY data_query_id, range_start, range_end ORDER BY refreshed_at, run_id)
            AS previous_run_id
    FROM extract_runs
    QUALIFY previous_run_id IS NOT NULL
),
seen AS (
    SELECT run_id AS seen_in, lower(id) AS id, max(last_change_date) AS changed_at
    FROM ticket_activities
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, id, previous_run_id,
    CASE
        WHEN earlier.id IS NULL THEN 'added'
        WHEN later.id IS NULL THEN 'removed'
        WHEN earlier.changed_at IS DISTINCT FROM later.changed_at THEN 'changed'
    END AS change
FROM (SELECT * FROM pairs JOIN seen ON seen_in = run_id) later
FULL JOIN (SELECT * FROM pairs JOIN seen ON seen_in = previous_run_id) earlier USING (run_id, previous_run_id, id)
WHERE change IS NOT NULL
