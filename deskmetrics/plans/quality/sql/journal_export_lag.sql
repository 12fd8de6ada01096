SELECT exported_at::DATE AS export_date, count(*) AS entries,
    count(*) FILTER (exported_at > created_at + INTERVAL 1 HOUR) AS over_one_hour,
    count(*) FILTER (exported_at > created_at + INTERVAL 24 HOUR) AS over_one_day,
    count(DISTINCT created_at::DATE) FILTER (created_at::DATE < exported_at::DATE) AS earlier_days_touched,
    min(created_at) AS oldest_created_at
FROM (SELECT DISTINCT entry_id, created_at, exported_at FROM ticket_journal)
GROUP BY export_date
