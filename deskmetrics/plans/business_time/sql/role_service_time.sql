-- uses: role_intervals, service_clock
WITH pieces AS (
    SELECT object_id, role_id, month::DATE AS month, greatest(valid_from, month) AS began_at,
        least(valid_to, month + INTERVAL 1 MONTH) AS ended_at
    FROM (
        SELECT *, unnest(range(TIMESTAMP '2021-10-01', TIMESTAMP '2024-10-01', INTERVAL 1 MONTH)) AS month
        FROM role_intervals
    )
    WHERE began_at < ended_at
)
SELECT role_id, month, count(*) AS stays, count(DISTINCT p.object_id) AS tickets,
    sum(greatest(b.reading - a.reading, 0))::BIGINT AS service_minutes
FROM pieces p
JOIN service_clock a ON a.object_id = p.object_id AND a.instant = began_at
JOIN service_clock b ON b.object_id = p.object_id AND b.instant = ended_at
GROUP BY ALL
