-- uses: recent_typed_tickets, ticket_role_stats
SELECT ticket_id, (state_code IS NOT DISTINCT FROM 204)::INTEGER AS is_closed, started_in_fls AS is_created_for_fls,
    (started_in_fls = 1 AND has_non_fls_history = 0 AND is_closed = 1)::INTEGER AS is_fls_resolution,
    (started_in_fls = 1 AND has_non_fls_history = 1)::INTEGER AS is_escalated
FROM recent_typed_tickets JOIN ticket_state USING (object_id) JOIN ticket_role_stats USING (object_id)
