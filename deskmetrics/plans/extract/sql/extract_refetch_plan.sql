-- uses: load_metrics
WITH spans AS (
    SELECT data_query_id, run_id, refreshed_at, range_start AS since, least(range_end, refreshed_at) AS until,
        stop_reason = 'empty' AND rows_unread = 0 AS complete
    FROM extract_runs JOIN load_metrics USING (run_id)
    WHERE since < until
),
starts AS (
    SELECT data_query_id, min(range_start) AS gap_start FROM extract_runs GROUP BY ALL
    UNION
    SELECT data_query_id, until FROM spans WHERE complete
),
gaps AS (
    SELECT g.data_query_id, gap_start, least(min(since), TIMESTAMP '2024-10-01') AS gap_end
    FROM starts g LEFT JOIN spans s ON s.data_query_id = g.data_query_id AND complete AND until > gap_start
    GROUP BY ALL
)
SELECT g.data_query_id, gap_start, gap_end, count(run_id) AS incomplete_runs,
    last(run_id ORDER BY refreshed_at, run_id) AS last_run_id
FROM gaps g
LEFT JOIN spans s ON s.data_query_id = g.data_query_id AND NOT complete AND since < gap_end AND until > gap_start
WHERE gap_start < gap_end
GROUP BY ALL
