SELECT kind, id, count(*) AS estimated_rows
FROM (SELECT unnest(['ticket', 'user']) AS kind, unnest([object_id, creator_id]) AS id FROM ticket_journal)
WHERE id IS NOT NULL
GROUP BY kind, id
HAVING count(*) * 500 >= (SELECT count(*) FROM ticket_journal)
