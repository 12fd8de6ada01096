-- uses: landed_pages
WITH expected AS (
    SELECT run_id, 0 AS page_no FROM extract_runs
    UNION SELECT run_id, page_no + 1 FROM landed_pages WHERE len(elements) > 0
),
faults AS (
    SELECT run_id, page_no, 'missing' AS error FROM expected ANTI JOIN landed_pages USING (run_id, page_no)
    UNION ALL
    SELECT run_id, page_no,
        CASE WHEN json_valid(body) THEN 'not_array' WHEN regexp_matches(body, '\S') THEN 'bad_json' ELSE 'no_body' END
    FROM landed_pages
    WHERE elements IS NULL
)
SELECT *,
    (
        SELECT coalesce(sum(len(elements)), 0) FROM landed_pages p WHERE p.run_id = f.run_id AND p.page_no > f.page_no
    )::BIGINT
        AS rows_after,
    printf('Page %d of run %d was not loaded: %s', page_no, run_id, f.error) AS message
FROM faults f
