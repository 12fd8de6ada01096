-- uses: decoded_entries
SELECT DISTINCT object_id, created_at AS valid_from,
    role_id FROM decoded_entries WHERE action_code IN (1, 3, 19, 30, 74)
