SELECT * FROM tickets WHERE coalesce(type_ticket, type_incident, type_service_request) IS NOT NULL
