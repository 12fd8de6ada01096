-- uses: decoded_entries
SELECT DISTINCT object_id, user_id FROM decoded_entries WHERE action_code IN (2, 7, 8, 11, 30, 84)
