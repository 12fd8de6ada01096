-- uses: ticket_activities
WITH observations AS (
    SELECT DISTINCT ON (lower(a.id), refresh_timestamp_utc) lower(a.id) AS id, state_value,
        lower(recipient_role_value) AS recipient_role_value, lower(recipient_value) AS recipient_value,
        refresh_timestamp_utc AS valid_from
    FROM ticket_activities a
    WHERE a.id IS NOT NULL
    ORDER BY last_change_date DESC NULLS LAST, run_id DESC, page_no DESC, position DESC
),
versions AS (
    SELECT *, to_json([state_value::VARCHAR, recipient_role_value, recipient_value])::VARCHAR AS tracked
    FROM observations
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, (row_number() OVER history)::INTEGER AS version_no, state_value, recipient_role_value, recipient_value,
    valid_from, lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY id ORDER BY valid_from)
