SELECT api_name, symbol, market_code, asset_type,
    CASE WHEN symbol NOT IN (SELECT symbol FROM instrument_master) THEN 'unknown_symbol'
         WHEN (symbol, market_code, asset_type) IN (SELECT (symbol, market_code, asset_type) FROM instrument_master) THEN 'not_active'
         ELSE 'other_market_or_type' END AS reason,
    count(*) AS records, min(request_date) AS first_request_date, max(request_date) AS last_request_date
FROM (
    SELECT 'daily_price' AS api_name, * FROM price_records
    UNION ALL BY NAME
    SELECT 'corporate_actions' AS api_name, * FROM action_records
)
WHERE instrument_id IS NULL
GROUP BY api_name, symbol, market_code, asset_type
