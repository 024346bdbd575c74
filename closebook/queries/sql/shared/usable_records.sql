-- The good records, with whether their load is clean and their place in arrival order.
SELECT api_name, request_date, payload_id, position, fields, is_clean,
    row_number() OVER (ORDER BY request_date, payload_id, position) AS arrival
FROM judged_records JOIN counted_loads USING (api_name, request_date)
WHERE is_good
