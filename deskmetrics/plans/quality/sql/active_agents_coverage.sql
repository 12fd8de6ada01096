-- uses: agent_interactions, current_role_since
SELECT date_trunc('month', i.created_at)::DATE AS month,
    CASE
        WHEN i.created_at >= valid_from THEN 'included'
        WHEN i.created_at < valid_from THEN 'before_last_assignment'
        WHEN recipient_role_id IS NULL THEN 'no_current_role'
        ELSE 'never_assigned'
    END AS outcome,
    count(*) AS interactions
FROM agent_interactions i JOIN tickets USING (object_id) LEFT JOIN current_role_since USING (object_id)
GROUP BY ALL
