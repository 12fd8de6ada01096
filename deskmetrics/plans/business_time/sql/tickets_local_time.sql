-- uses: ticket_levels
SELECT DISTINCT ticket_id, profile_id, start_local, end_local,
    date_sub('minute', created_at, start_local)::INTEGER AS start_offset_min,
    date_sub('minute', closed_at, end_local)::INTEGER AS end_offset_min
FROM ticket_levels
WHERE closed_at IS NOT NULL AND created_at >= '2021-10-01'
