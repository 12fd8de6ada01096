-- uses: relevant_entries
SELECT object_id, (row_number() OVER (PARTITION BY object_id ORDER BY valid_from, role_id))::INTEGER AS assignment_rank,
    valid_from, role_id, is_fls
FROM (SELECT DISTINCT object_id, created_at AS valid_from, role_id, is_fls FROM relevant_entries)
