-- uses: ticket_activities
SELECT data_query_id, range_start, range_end, run_id, page_no, position, id, last_change_date, closed_date, state_value,
    refresh_timestamp_utc
FROM (
    SELECT DISTINCT ON (data_query_id, range_start, range_end) *
    FROM extract_runs
    ORDER BY refreshed_at DESC, run_id DESC
)
JOIN ticket_activities USING (run_id)
