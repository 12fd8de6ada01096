-- uses: landed_elements
WITH texts AS (
    SELECT run_id, page_no, position,
        element ->> '/Sys-Entity' AS sys_entity,
        element ->> '/TicketNumber' AS ticket_number,
        element ->> '/LastChangeDate' AS last_change_date,
        element ->> '/ClosedDate' AS closed_date,
        element ->> '/CreatedDate' AS created_date,
        element ->> '/EscalatedDate' AS escalated_date,
        element ->> '/SolutionTimeEscalated' AS solution_time_escalated,
        element ->> '/ReactionTimeEscalated' AS reaction_time_escalated,
        element ->> '/Ud_SolutionTimeEscalatedInRole' AS ud_solution_time_escalated_in_role,
        element ->> '/Ud_SolutionTimeEscalatedInRole_Value' AS ud_solution_time_escalated_in_role_value,
        element ->> '/SLA' AS sla,
        element ->> '/SLA_Value' AS sla_value,
        element ->> '/SolutionPoint' AS solution_point,
        element ->> '/Category' AS category,
        element ->> '/Category_Value' AS category_value,
        element ->> '/RecipientRole' AS recipient_role,
        element ->> '/RecipientRole_Value' AS recipient_role_value,
        element ->> '/Creator' AS creator,
        element ->> '/Creator_Value' AS creator_value,
        element ->> '/Initiator' AS initiator,
        element ->> '/Initiator_Value' AS initiator_value,
        element ->> '/Recipient' AS recipient,
        element ->> '/Recipient_Value' AS recipient_value,
        element ->> '/InitiatorCompany' AS initiator_company,
        element ->> '/Id' AS id,
        element ->> '/Sys-ObjectId' AS sys_object_id,
        element ->> '/Sys-DisplayName' AS sys_display_name,
        element ->> '/Sys-Name' AS sys_name,
        element ->> '/Sys-TimeStamp' AS sys_time_stamp,
        element ->> '/State' AS state,
        element ->> '/State_Value' AS state_value,
        element ->> '/Sys-EntityState' AS sys_entity_state,
        timezone('UTC', refreshed_at) AS refresh_timestamp_utc,
        is_kept
    FROM landed_elements
),
times AS (
    SELECT text, try_cast(
        part.minute || coalesce(nullif(part.second, ''), ':00') || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ
    ) AS instant
    FROM (
        SELECT DISTINCT text, regexp_extract(
            regexp_replace(text, '(\.\d{6})\d+', '\1'),
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?|)(Z|[+-]\d\d(?::?\d\d)?|)$',
            ['minute', 'second', 'zone']
        ) AS part
        FROM (
            SELECT unnest([last_change_date, closed_date, created_date, escalated_date, solution_point]) AS text
            FROM texts
        )
    )
)
SELECT * REPLACE (
    (SELECT instant FROM times WHERE text = last_change_date) AS last_change_date,
    (SELECT instant FROM times WHERE text = closed_date) AS closed_date,
    (SELECT instant FROM times WHERE text = created_date) AS created_date,
    (SELECT instant FROM times WHERE text = escalated_date) AS escalated_date,
    MAP {'true': true, 'false': false}[lower(solution_time_escalated)] AS solution_time_escalated,
    MAP {'true': true, 'false': false}[lower(reaction_time_escalated)] AS reaction_time_escalated,
    (SELECT instant FROM times WHERE text = solution_point) AS solution_point,
    try_cast(regexp_extract(state_value, '^[+-]?\d+$') AS BIGINT) AS state_value,
    try_cast(regexp_extract(sys_entity_state, '^[+-]?\d+$') AS BIGINT) AS sys_entity_state
)
FROM texts
