FROM daily_price_raw WHERE market_code IN ('KOSPI', 'KOSDAQ', 'ETF')
