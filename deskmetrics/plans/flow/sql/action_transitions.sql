WITH steps AS (
    SELECT object_id, lag(action_code) OVER journey AS from_action, action_code AS to_action,
        date_sub('second', lag(created_at) OVER journey, created_at) AS wait
    FROM (SELECT DISTINCT * EXCLUDE (payload) FROM ticket_journal)
    WINDOW journey AS (PARTITION BY object_id ORDER BY created_at, entry_id)
)
SELECT from_action, to_action, count(*) AS transitions, count(DISTINCT object_id) AS tickets,
    sum(wait)::BIGINT AS total_wait_seconds, list_sort(list(wait))[(count(*) + 1) // 2] AS median_wait_seconds
FROM steps
WHERE from_action IS NOT NULL
GROUP BY ALL
