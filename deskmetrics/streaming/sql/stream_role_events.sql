-- uses: role_events
SELECT * FROM role_events
