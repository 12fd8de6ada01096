-- uses: landed_pages
WITH totals AS (
    SELECT run_id, r.refreshed_at AS executed_at, count(*) FILTER (is_kept) AS pages_fetched,
        coalesce(sum(len(elements)) FILTER (is_kept), 0)::BIGINT AS rows_fetched,
        coalesce(sum(len(elements)) FILTER (NOT is_kept), 0)::BIGINT AS rows_unread
    FROM extract_runs r LEFT JOIN landed_pages USING (run_id)
    GROUP BY ALL
)
SELECT t.run_id, pages_fetched, rows_fetched,
    CASE WHEN page_no IS NULL THEN 'missing' WHEN elements IS NULL THEN 'failed' ELSE 'empty' END AS stop_reason,
    rows_unread, executed_at
FROM totals t LEFT JOIN landed_pages p ON p.run_id = t.run_id AND page_no = pages_fetched
