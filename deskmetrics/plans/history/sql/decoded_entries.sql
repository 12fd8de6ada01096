-- uses: parsed_entries
SELECT * EXCLUDE (payload, texts),
    CASE WHEN action_code IN (1, 3, 19, 30) THEN guids[1] WHEN action_code = 74 THEN guids[2] END AS role_id,
    CASE
        WHEN action_code IN (7, 8, 11, 84) THEN creator_id
        WHEN action_code = 2 THEN guids[1]
        WHEN action_code = 30 THEN guids[2]
    END AS user_id
FROM parsed_entries
