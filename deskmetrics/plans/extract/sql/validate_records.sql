-- uses: landed_elements
WITH checked AS (
    SELECT *, [field FOR field IN ['Id', 'Sys-ObjectId'] IF list_contains(json_keys(element), field)][1] AS found
    FROM landed_elements
    WHERE is_kept
)
SELECT run_id, page_no, position, element ->> ('/' || found) AS value,
    CASE
        WHEN coalesce(json_type(element), 'NULL') = 'NULL' THEN 'null_record'
        WHEN json_type(element) <> 'OBJECT' THEN 'not_object'
        WHEN found IS NULL THEN 'no_field'
    END AS error,
    IF(json_type(element) = 'OBJECT' AND found IS NULL, coalesce(array_to_string(json_keys(element), ', '), ''), NULL)
        AS available_fields
FROM checked
