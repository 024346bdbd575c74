SELECT 'daily_price' AS api_name, * EXCLUDE (is_clean, arrival) FROM price_records WHERE is_clean
