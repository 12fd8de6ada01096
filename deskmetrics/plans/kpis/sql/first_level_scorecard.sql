-- uses: first_level_resolution, ranked_relevant_roles, active_agents_full_history
WITH results AS (
    SELECT role_id, date_trunc('month', created_at)::DATE AS month, count(*) AS started,
        sum(is_closed)::BIGINT AS closed, sum(is_fls_resolution)::BIGINT AS resolved,
        sum(is_escalated)::BIGINT AS escalated, resolved / nullif(closed, 0) AS resolution_rate
    FROM first_level_resolution JOIN tickets USING (ticket_id) JOIN ranked_relevant_roles USING (object_id)
    WHERE is_created_for_fls = 1 AND assignment_rank = 1
    GROUP BY role_id, month
)
SELECT *,
    (SELECT sum(o.resolved) / nullif(sum(o.closed), 0) FROM results o
        WHERE o.role_id = r.role_id AND o.month BETWEEN r.month - INTERVAL 2 MONTH AND r.month) AS resolution_rate_3m,
    IF(resolution_rate IS NULL, NULL, (SELECT count(*) + 1 FROM results o
        WHERE o.month = r.month AND o.resolution_rate > r.resolution_rate))::INTEGER AS place,
    (SELECT count(DISTINCT user_id) FROM active_agents_full_history a
        WHERE a.role_id = r.role_id AND date_trunc('month', a.date) = r.month) AS agents
FROM results r
