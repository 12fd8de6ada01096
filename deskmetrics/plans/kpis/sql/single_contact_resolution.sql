-- uses: recent_typed_tickets, participating_users
WITH head_counts AS (SELECT object_id, count(user_id) AS people FROM participating_users GROUP BY object_id)
SELECT ticket_id, (state_code IS NOT DISTINCT FROM 204)::INTEGER AS is_closed,
    (is_closed = 1 AND people = 1)::INTEGER AS is_single_contact_resolution
FROM recent_typed_tickets JOIN ticket_state USING (object_id) JOIN head_counts USING (object_id)
WHERE people > 0
