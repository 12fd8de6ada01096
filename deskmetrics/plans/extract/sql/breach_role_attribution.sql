-- uses: latest_ticket_snapshot, role_intervals
WITH breaches AS (
    SELECT id, lower(ud_solution_time_escalated_in_role_value) AS noted_role_id,
        timezone('UTC', solution_point) AS deadline
    FROM latest_ticket_snapshot
    WHERE solution_time_escalated AND solution_point IS NOT NULL
),
stays AS (SELECT * FROM breaches JOIN tickets ON id = ticket_id JOIN role_intervals USING (object_id)),
holding AS (
    SELECT id,
        role_id AS holding_role_id FROM stays WHERE valid_from <= deadline AND coalesce(deadline < valid_to, true)
),
longest AS (
    SELECT DISTINCT ON (id) id, role_id AS longest_role_id,
        sum(epoch_us(least(valid_to, deadline)) - epoch_us(valid_from)) AS micros
    FROM stays
    WHERE valid_from < least(valid_to, deadline)
    GROUP BY id, role_id
    ORDER BY micros DESC, role_id
)
SELECT id, noted_role_id, holding_role_id, longest_role_id, (micros // 1000000)::BIGINT AS longest_seconds
FROM breaches LEFT JOIN holding USING (id) LEFT JOIN longest USING (id)
