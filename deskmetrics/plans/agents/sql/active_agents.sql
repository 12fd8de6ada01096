-- uses: agent_interactions, current_role_since
SELECT created_at::DATE AS date, creator_id AS user_id, role_id, count(*) AS journal_interactions
FROM agent_interactions JOIN current_role_since USING (object_id)
WHERE created_at >= valid_from
GROUP BY ALL
ORDER BY date DESC, user_id, role_id
