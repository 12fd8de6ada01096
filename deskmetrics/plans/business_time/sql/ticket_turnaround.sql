-- uses: tickets_local_time, ticket_day_windows
SELECT ticket_id, min(start_local) AS start_local, min(end_local) AS end_local,
    min(start_offset_min) AS start_offset_min, min(end_offset_min) AS end_offset_min,
    (coalesce(sum(levels * (effective_end - effective_start)), 0) / 60)::DECIMAL(10, 2) AS net_turnaround_hours,
    sum(IF(effective_start IS NULL, 0, levels))::BIGINT AS net_turnaround_days
FROM ticket_day_windows JOIN tickets_local_time USING (ticket_id, profile_id)
GROUP BY ticket_id
