WITH days AS (
    SELECT day::DATE AS trade_date, isodow(day) <= 5 AS is_open, 'KRX' AS market_scope,
        if(is_open, '09:00:00', NULL) AS open_time, if(is_open, '15:30:00', NULL) AS close_time, false AS is_half_day,
        if(day::DATE IN (SELECT trade_date FROM market_calendar), 'updated', 'inserted') AS merge_action
    FROM generate_series(DATE '2025-06-20', DATE '2025-12-31', INTERVAL 1 DAY) AS spine (day)
    UNION ALL
    SELECT trade_date, is_open, market_scope, open_time, close_time, is_half_day, 'kept'
    FROM market_calendar
    WHERE trade_date NOT BETWEEN '2025-06-20' AND '2025-12-31'
)
SELECT *,
    (SELECT max(trade_date) FROM days WHERE is_open AND market_scope = day.market_scope AND trade_date < day.trade_date)
        AS prev_trade_date,
    (SELECT min(trade_date) FROM days WHERE is_open AND day.is_open AND market_scope = day.market_scope AND trade_date > day.trade_date)
        AS next_trade_date
FROM days AS day
