-- uses: latest_ticket_snapshot
WITH contacts AS (
    SELECT id, created_date, [lower(initiator_value), lower(category_value)] AS topic,
        lag(id) OVER series AS previous_id, epoch_us(created_date) - epoch_us(lag(created_date) OVER series) AS micros,
        coalesce(micros / 3600e6 <= 168, false) AS is_repeat
    FROM latest_ticket_snapshot
    WHERE initiator_value IS NOT NULL AND category_value IS NOT NULL AND created_date IS NOT NULL
    WINDOW series AS (PARTITION BY topic ORDER BY created_date, id)
)
SELECT id, previous_id, micros // 1000000 AS gap_seconds,
    last_value(IF(is_repeat, NULL, id) IGNORE NULLS) OVER (PARTITION BY topic ORDER BY created_date, id) AS first_id
FROM contacts
QUALIFY is_repeat
