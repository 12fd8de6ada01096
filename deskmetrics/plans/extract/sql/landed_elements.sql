-- uses: landed_pages
SELECT * EXCLUDE (body, elements), (generate_subscripts(elements, 1) - 1)::INTEGER AS position,
    unnest(elements) AS element
FROM landed_pages
