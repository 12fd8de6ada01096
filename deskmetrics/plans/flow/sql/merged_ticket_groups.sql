-- uses: parsed_entries
WITH RECURSIVE
merges AS (
    SELECT a.ticket_id AS one, b.ticket_id AS other
    FROM parsed_entries JOIN tickets a USING (object_id) JOIN tickets b ON b.ticket_id = guids[1]
    WHERE action_code IN (9, 33, 34) AND one <> other
),
links AS (SELECT one, other FROM merges UNION SELECT other, one FROM merges),
reachable AS (
    SELECT one AS origin, other AS reached FROM links
    UNION
    SELECT origin, other FROM reachable JOIN links ON reached = one
)
SELECT origin AS ticket_id, first(reached ORDER BY created_at, reached) AS master_ticket_id, count(*) AS group_size
FROM reachable JOIN tickets t ON reached = t.ticket_id
GROUP BY origin
