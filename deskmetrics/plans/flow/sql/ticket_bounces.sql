-- uses: role_intervals, recent_typed_tickets
WITH marked AS (
    SELECT ticket_id, stay_no, role_id, stay_no > min(stay_no) OVER (PARTITION BY ticket_id, role_id) AS is_return,
        role_id = lag(role_id, 2) OVER (PARTITION BY ticket_id ORDER BY stay_no) AS is_ping_pong
    FROM role_intervals JOIN recent_typed_tickets USING (object_id)
)
SELECT ticket_id, count(*) AS stays, count(DISTINCT role_id) AS distinct_roles,
    count(*) FILTER (is_return) AS "returns",
    count(*) FILTER (is_ping_pong) AS ping_pongs,
    list_max([len(rally) FOR rally IN string_split(string_agg(IF(is_ping_pong, 'x', ' '), '' ORDER BY stay_no), ' ')])
        AS longest_rally
FROM marked
GROUP BY ticket_id
HAVING bool_or(is_return)
