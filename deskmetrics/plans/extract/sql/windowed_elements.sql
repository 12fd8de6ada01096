-- uses: typed_elements
SELECT e.*
FROM typed_elements e JOIN extract_runs USING (run_id)
WHERE closed_date IS NULL
    OR last_change_date >= timezone('UTC', range_start) AND last_change_date < timezone('UTC', range_end)
