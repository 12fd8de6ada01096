SELECT 'repeated_journal_rows' AS check_name, count(*) - count(DISTINCT entry_id) AS violations FROM ticket_journal
UNION ALL
SELECT 'entries_without_ticket', count(DISTINCT entry_id) FROM ticket_journal ANTI JOIN tickets USING (object_id)
UNION ALL
SELECT 'entries_before_ticket', count(DISTINCT entry_id)
FROM ticket_journal j JOIN tickets t USING (object_id)
WHERE j.created_at < t.created_at
UNION ALL
SELECT 'without_journal', count(*) FROM tickets ANTI JOIN ticket_journal USING (object_id)
UNION ALL
SELECT 'without_state', count(*) FROM tickets ANTI JOIN ticket_state USING (object_id)
UNION ALL
SELECT 'closed_before_created', count(*) FROM tickets WHERE closed_at < created_at
UNION ALL
SELECT 'state_disagrees', count(*)
FROM tickets JOIN ticket_state USING (object_id)
WHERE (state_code IS NOT DISTINCT FROM 204) <> (closed_at IS NOT NULL)
UNION ALL
SELECT 'unknown_role', count(recipient_role_id) FROM tickets ANTI JOIN support_roles ON recipient_role_id = role_id
UNION ALL
SELECT 'unknown_sla', count(sla_id) FROM tickets ANTI JOIN slas USING (sla_id)
UNION ALL
SELECT 'several_levels', count(*)
FROM tickets t
WHERE (
    SELECT count(*) FROM slas s JOIN sla_levels l USING (object_id)
    WHERE s.sla_id = t.sla_id AND l.priority = t.priority
) > 1
