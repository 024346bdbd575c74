WITH days AS (
    SELECT *,
        (SELECT count(DISTINCT instrument_id) FROM daily_price_raw WHERE trade_date = day.trade_date) AS instruments,
        (SELECT max(trade_date) FROM market_calendar
         WHERE is_open AND market_scope = day.market_scope AND trade_date < day.trade_date) AS expected_prev,
        (SELECT min(trade_date) FROM market_calendar
         WHERE is_open AND day.is_open AND market_scope = day.market_scope AND trade_date > day.trade_date) AS expected_next
    FROM (FROM market_calendar FULL JOIN (SELECT DISTINCT trade_date FROM daily_price_raw) USING (trade_date)) AS day
)
SELECT trade_date, instruments, expected_prev, expected_next,
    CASE WHEN is_open IS NULL THEN ['not_in_calendar'] ELSE list_where(
        ['open_without_bars', 'closed_with_bars', 'wrong_prev', 'wrong_next'],
        [is_open AND instruments = 0, NOT is_open AND instruments > 0,
         prev_trade_date IS DISTINCT FROM expected_prev, next_trade_date IS DISTINCT FROM expected_next]
    ) END AS problems
FROM days
