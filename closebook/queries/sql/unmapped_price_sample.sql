SELECT request_date, (row_number() OVER (PARTITION BY request_date ORDER BY arrival))::INT AS sample_no,
    symbol, market_code, asset_type, count(*) OVER (PARTITION BY request_date) AS unmapped_records
FROM price_records
WHERE is_clean AND instrument_id IS NULL
QUALIFY sample_no <= if(request_date IN (SELECT request_date FROM price_records WHERE instrument_id IS NOT NULL), 10, 5)
