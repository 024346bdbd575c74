SELECT 'daily_price' AS api_name, request_date, market_code AS folder_key, count(*) AS row_count
FROM price_records WHERE is_clean AND instrument_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'index_daily', request_date, index_family, count(*) FROM index_records WHERE is_clean GROUP BY ALL
