-- uses: typed_tickets, agent_interactions
SELECT recipient_role_id AS role_id,
    list_max([band FOR band IN [0, 7, 30, 90, 365] IF created_at + to_days(band) <= TIMESTAMP '2024-10-01'])
        AS age_from_days,
    count(*) AS tickets,
    count(*) FILTER (object_id NOT IN (
        SELECT i.object_id FROM agent_interactions i WHERE i.created_at >= '2024-09-01' AND i.created_at < '2024-10-01'
    )) AS untouched,
    min(created_at) AS oldest_created_at
FROM typed_tickets
WHERE created_at < '2024-10-01' AND (closed_at IS NULL OR closed_at >= '2024-10-01')
GROUP BY role_id, age_from_days
