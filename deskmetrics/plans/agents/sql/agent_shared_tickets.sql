-- uses: participating_users
WITH people AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS objects FROM participating_users)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_tickets,
    count(*) / (a.objects + b.objects - count(*)) AS overlap
FROM people a JOIN people b ON a.object_id = b.object_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.objects, b.objects
HAVING count(*) >= 3
