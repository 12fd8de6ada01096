-- uses: landed_pages
SELECT run_id, page_no, coalesce(len(elements), 0)::INTEGER AS elements, is_kept FROM landed_pages
