-- uses: first_level_resolution, ranked_relevant_roles
WITH histories AS (
    SELECT object_id, list(r ORDER BY assignment_rank) AS steps, min(assignment_rank) FILTER (is_fls = 0) AS escalation,
        max(assignment_rank) FILTER (is_fls = 1) > escalation AS came_back
    FROM ranked_relevant_roles r
    GROUP BY object_id
)
SELECT ticket_id, steps[escalation].valid_from AS escalated_at, steps[escalation - 1].role_id AS from_role_id,
    steps[escalation].role_id AS to_role_id,
    date_sub('second', steps[1].valid_from, escalated_at) AS seconds_in_first_level, came_back
FROM first_level_resolution JOIN tickets USING (ticket_id) JOIN histories USING (object_id)
WHERE is_escalated = 1
