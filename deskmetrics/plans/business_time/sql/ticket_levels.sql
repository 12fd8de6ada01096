-- Each ticket with every matching service level that reaches a profile and a zone.
SELECT t.*, p.profile_id, p.object_id AS profile_object_id, iana_id,
    timezone(iana_id, timezone('UTC', created_at)) AS start_local,
    timezone(iana_id, timezone('UTC', closed_at)) AS end_local
FROM tickets t
JOIN slas s USING (sla_id)
JOIN sla_levels l ON l.object_id = s.object_id AND l.priority = t.priority
JOIN time_profiles p USING (profile_id)
JOIN time_zones USING (zone_key)
