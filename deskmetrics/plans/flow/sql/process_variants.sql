-- uses: recent_typed_tickets
WITH journeys AS (
    SELECT object_id, list(action_code ORDER BY created_at, entry_id) AS actions
    FROM (SELECT DISTINCT * EXCLUDE (payload) FROM ticket_journal)
    GROUP BY object_id
)
SELECT array_to_string(list_filter(actions, lambda code, place: list_position(actions, code) = place), '>') AS variant,
    count(*) AS tickets, sum(len(actions))::BIGINT AS entries, count(closed_at) AS closed,
    count(*) / sum(count(*)) OVER () AS share
FROM journeys JOIN recent_typed_tickets USING (object_id)
GROUP BY 1
