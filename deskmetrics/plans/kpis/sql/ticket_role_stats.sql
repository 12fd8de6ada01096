-- uses: ranked_relevant_roles
SELECT object_id, arg_min(is_fls, assignment_rank) AS started_in_fls, 1 - min(is_fls) AS has_non_fls_history
FROM ranked_relevant_roles
GROUP BY object_id
