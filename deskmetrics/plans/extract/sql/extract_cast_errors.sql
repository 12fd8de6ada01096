-- uses: landed_elements, typed_elements
WITH cells AS (
    SELECT data_query_id, element, unnest(map_entries(MAP {
        'LastChangeDate': last_change_date IS NOT NULL,
        'ClosedDate': closed_date IS NOT NULL,
        'CreatedDate': created_date IS NOT NULL,
        'EscalatedDate': escalated_date IS NOT NULL,
        'SolutionPoint': solution_point IS NOT NULL,
        'SolutionTimeEscalated': solution_time_escalated IS NOT NULL,
        'ReactionTimeEscalated': reaction_time_escalated IS NOT NULL,
        'State_Value': state_value IS NOT NULL,
        'Sys-EntityState': sys_entity_state IS NOT NULL
    })) AS cell
    FROM landed_elements l JOIN typed_elements USING (run_id, page_no, position)
    WHERE l.is_kept AND json_type(element) = 'OBJECT'
)
SELECT data_query_id, cell.key AS field, count(*) - count(element ->> ('/' || cell.key)) AS absent,
    count(*) FILTER (cell.value) AS converted, count(*) - absent - converted AS failed
FROM cells
GROUP BY data_query_id, field
