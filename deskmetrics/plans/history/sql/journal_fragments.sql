-- uses: parsed_entries
SELECT entry_id, coalesce(len(texts), 0)::INTEGER AS fragment_count, guids[1] AS fragment_1, guids[2] AS fragment_2
FROM parsed_entries
WHERE payload IS NOT NULL
