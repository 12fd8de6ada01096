-- uses: decoded_entries
SELECT e.*, (support_role_type IS NOT DISTINCT FROM 10)::INTEGER AS is_fls
FROM decoded_entries e LEFT JOIN support_roles USING (role_id)
WHERE e.role_id IS NOT NULL AND (is_fls = 1 OR e.role_id NOT IN (
    SELECT unnest([default_role_tickets, default_role_incidents, default_role_service_requests]) FROM desk_config
))
