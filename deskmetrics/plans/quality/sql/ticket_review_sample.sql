-- uses: typed_tickets
SELECT ticket_id, recipient_role_id AS role_id, date_trunc('month', closed_at)::DATE AS month,
    count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 5) AS weight
FROM typed_tickets
WHERE closed_at >= '2021-10-01' AND closed_at < '2024-10-01'
WINDOW stratum AS (PARTITION BY role_id, month)
QUALIFY row_number() OVER (stratum ORDER BY sha256(ticket_id)) <= 5
