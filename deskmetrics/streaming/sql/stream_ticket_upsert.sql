-- uses: windowed_elements
SELECT DISTINCT ON (lower(e.id)) lower(e.id) AS id, run_id, last_change_date, closed_date, state_value,
    recipient_role_value, recipient_value, refresh_timestamp_utc
FROM windowed_elements e
WHERE e.id IS NOT NULL
ORDER BY last_change_date DESC NULLS LAST, refresh_timestamp_utc DESC, run_id DESC, page_no DESC, position DESC
