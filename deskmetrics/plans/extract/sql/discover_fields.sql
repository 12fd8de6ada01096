-- uses: kept_cells
WITH fields AS (
    SELECT data_query_id, field, min([epoch_us(refreshed_at), run_id, page_no, position, place]) AS first_seen,
        count(*) AS records, count(*) - count(value) AS null_values
    FROM kept_cells
    GROUP BY ALL
)
SELECT data_query_id, field, (row_number() OVER (PARTITION BY data_query_id ORDER BY first_seen))::INTEGER AS ordinal,
    first_seen[2] AS first_run_id, records, null_values
FROM fields
