-- uses: landed_elements, kept_cells
SELECT run_id, page_no, position, field, value
FROM (SELECT run_id, page_no, position FROM landed_elements WHERE is_kept)
JOIN (SELECT DISTINCT run_id, field FROM kept_cells) USING (run_id)
LEFT JOIN kept_cells USING (run_id, page_no, position, field)
