SELECT trade_date FROM market_calendar WHERE is_open UNION SELECT trade_date FROM daily_price_raw
