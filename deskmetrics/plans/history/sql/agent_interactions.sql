-- uses: agent_entries
SELECT object_id, created_at, creator_id, count(*) AS entries FROM agent_entries GROUP BY ALL
