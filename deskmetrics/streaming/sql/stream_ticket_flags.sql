-- uses: first_level_resolution, single_contact_resolution
SELECT * FROM first_level_resolution FULL JOIN single_contact_resolution USING (ticket_id, is_closed)
