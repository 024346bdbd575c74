-- The adjusted bars with a positive close, numbered, each with its return since the previous one.
SELECT *, adj_close / lag(adj_close) OVER series - 1 AS daily_return, lag(trade_date) OVER series AS previous_date,
    row_number() OVER series AS priced_no
FROM adjusted_bars
WHERE adj_close > 0
WINDOW series AS (PARTITION BY instrument_id ORDER BY trade_date)
