-- uses: parsed_entries
SELECT entry_id, needed, object_id, action_code,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'no_payload'
        WHEN texts IS NULL THEN 'bad_xml'
        WHEN len(texts) < number THEN 'no_fragment'
        WHEN guids[number] IS NULL THEN 'not_guid'
        WHEN needed = 'role' AND guids[number] NOT IN (SELECT role_id FROM support_roles) THEN 'unknown_role'
    END AS reason
FROM parsed_entries
JOIN (
    VALUES (1, 'role', 1), (3, 'role', 1), (19, 'role', 1), (30, 'role', 1), (74, 'role', 2),
        (2, 'user', 1), (30, 'user', 2)
)
    AS needs(action_code, needed, number) USING (action_code)
WHERE reason IS NOT NULL
