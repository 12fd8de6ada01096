-- uses: ticket_activities
SELECT DISTINCT ON (lower(id)) * REPLACE (lower(id) AS id)
FROM ticket_activities
WHERE id IS NOT NULL
ORDER BY last_change_date DESC NULLS LAST, refresh_timestamp_utc DESC, run_id DESC, page_no DESC, position DESC
