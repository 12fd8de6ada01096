-- uses: role_intervals
SELECT a.role_id AS from_role_id, b.role_id AS to_role_id, count(*) AS handoffs, count(DISTINCT a.object_id) AS tickets,
    sum(date_sub('second', a.valid_from, a.valid_to))::BIGINT AS held_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY a.role_id) AS share
FROM role_intervals a JOIN role_intervals b ON b.object_id = a.object_id AND b.stay_no = a.stay_no + 1
WHERE b.valid_from >= '2021-10-01'
GROUP BY a.role_id, b.role_id
