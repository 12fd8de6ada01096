-- Every minute of each profile's week: whether it is in service, and how many earlier ones are.
WITH covered AS (
    SELECT DISTINCT object_id, ((weekday - 1) * 1440 + minute) % 10080 AS minute
    FROM (
        SELECT *, unnest(range(start_minute, end_minute + IF(end_minute < start_minute, 1440, 0))) AS minute FROM shifts
    )
)
SELECT profile_id, minute, covered.minute IS NOT NULL AS in_service,
    count(covered.minute) OVER (PARTITION BY profile_id ORDER BY minute) - in_service::INTEGER AS earlier,
    count(covered.minute) OVER (PARTITION BY profile_id) AS weekly
FROM (SELECT *, unnest(range(10080)) AS minute FROM time_profiles) LEFT JOIN covered USING (object_id, minute)
