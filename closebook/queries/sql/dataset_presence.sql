SELECT trade_date, trade_date IN (SELECT trade_date FROM market_calendar) AS in_calendar,
    trade_date IN (SELECT trade_date FROM traded_rows) AS has_prices,
    trade_date IN (
        SELECT trade_date FROM index_daily WHERE index_family IN ('KOSPI', 'KOSDAQ', 'KOSPI200', 'SECTOR')
    ) AS has_index
FROM accountable_dates
