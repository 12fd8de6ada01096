-- uses: decoded_entries
SELECT time_bucket(INTERVAL 30 MINUTE, created_at) - to_minutes(earlier) AS window_start, role_id,
    count(*) AS assignments
FROM (SELECT *, unnest([0, 30]) AS earlier FROM decoded_entries)
WHERE role_id IS NOT NULL AND exported_at <= created_at + INTERVAL 24 HOUR
GROUP BY ALL
