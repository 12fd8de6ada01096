-- uses: role_events
WITH changes AS (
    SELECT object_id, role_id, valid_from, closed_at
    FROM role_events JOIN tickets USING (object_id)
    WHERE role_id IS NOT NULL
    QUALIFY role_id IS DISTINCT FROM lag(role_id) OVER (PARTITION BY object_id ORDER BY valid_from, role_id)
)
SELECT object_id, (row_number() OVER stays)::INTEGER AS stay_no, role_id, valid_from,
    coalesce(lead(valid_from) OVER stays, IF(closed_at IS NULL, NULL, greatest(closed_at, valid_from))) AS valid_to
FROM changes
WINDOW stays AS (PARTITION BY object_id ORDER BY valid_from, role_id)
