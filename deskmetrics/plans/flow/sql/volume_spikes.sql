WITH daily AS (SELECT sla_id, created_at::DATE AS date, count(*) AS tickets FROM tickets GROUP BY ALL)
SELECT d.sla_id, d.date, d.tickets, avg(coalesce(b.tickets, 0)) AS baseline_mean,
    sqrt(avg(coalesce(b.tickets, 0) ** 2) - baseline_mean ** 2) AS baseline_sd
FROM (SELECT *, unnest(range(1, 9))::INTEGER AS weeks FROM daily) d
LEFT JOIN daily b ON b.sla_id IS NOT DISTINCT FROM d.sla_id AND b.date = d.date - 7 * weeks
WHERE d.date BETWEEN '2021-10-01' AND '2024-09-30' AND d.tickets >= 5
GROUP BY d.sla_id, d.date, d.tickets
HAVING d.tickets > baseline_mean + 3 * baseline_sd
