-- uses: decoded_entries
SELECT entry_id, object_id, created_at, creator_id, action_code, role_id, user_id,
    IF(exported_at < '2024-07-01', 1, 2) AS delivery
FROM decoded_entries
