-- uses: scheduled_tickets, role_events
-- For tables that are in the imported form already: lower-case GUIDs, and iana_id in agreement with zone_id.
SELECT t.ticket_id, t.object_id, t.recipient_role_id, state_code, support_role_type, profile_id,
    start_local AS created_local,
    (SELECT count(DISTINCT entry_id) FROM ticket_journal j WHERE j.object_id = t.object_id) AS entries,
    (SELECT count(DISTINCT role_id) FROM role_events e JOIN support_roles USING (role_id)
        WHERE e.object_id = t.object_id) AS known_roles
FROM tickets t
LEFT JOIN ticket_state USING (object_id)
LEFT JOIN support_roles ON role_id = t.recipient_role_id
LEFT JOIN scheduled_tickets USING (ticket_id)
