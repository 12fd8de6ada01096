-- uses: typed_tickets
SELECT * FROM typed_tickets WHERE created_at >= '2021-10-01'
