-- uses: ticket_levels
SELECT DISTINCT ON (ticket_id) * FROM ticket_levels ORDER BY profile_id
