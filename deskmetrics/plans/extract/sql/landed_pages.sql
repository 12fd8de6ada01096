-- Each page of a known run once. Its elements are null unless it is a well-formed JSON array.
WITH parsed AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN IF(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), NULL) END AS elements
    FROM (SELECT DISTINCT run_id, page_no, body FROM extract_pages) JOIN extract_runs USING (run_id)
)
SELECT *, count(*) FILTER (len(elements) > 0) OVER (PARTITION BY run_id ORDER BY page_no) = page_no + 1 AS is_kept
FROM parsed
