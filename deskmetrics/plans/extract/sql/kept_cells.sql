-- uses: landed_elements
SELECT *, element ->> ('/' || replace(replace(field, '~', '~0'), '/', '~1')) AS value
FROM (
    SELECT *, unnest(json_keys(element)) AS field, generate_subscripts(json_keys(element), 1) AS place
    FROM landed_elements
    WHERE is_kept
)
