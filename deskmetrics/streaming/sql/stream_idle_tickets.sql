SELECT object_id, created_at AS idle_since,
    lead(created_at) OVER (PARTITION BY object_id ORDER BY created_at) AS resumed_at
FROM (SELECT object_id, created_at, bool_or(action_code = 8) AS is_closing FROM ticket_journal GROUP BY ALL)
QUALIFY NOT is_closing AND coalesce(resumed_at, '2024-10-01') > idle_since + INTERVAL 168 HOUR
