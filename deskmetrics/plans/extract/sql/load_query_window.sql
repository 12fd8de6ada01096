-- uses: typed_elements
FROM (
    SELECT DISTINCT ON (data_query_id, lower(id)) data_query_id, lower(id) AS id, run_id, ticket_number, created_date,
        last_change_date, closed_date, state_value, refresh_timestamp_utc
    FROM typed_elements JOIN extract_runs USING (run_id)
    WHERE is_kept AND id IS NOT NULL
    ORDER BY last_change_date DESC NULLS LAST, refresh_timestamp_utc DESC, run_id DESC, page_no DESC, position DESC
)
WHERE closed_date IS NULL
    OR last_change_date >= TIMESTAMPTZ '2024-06-15 00:00:00+00'
    AND last_change_date < TIMESTAMPTZ '2024-09-15 00:00:00+00'
