WITH grid AS (
    SELECT instrument_id, trade_date
    FROM (SELECT instrument_id, min(trade_date) AS first_date, max(trade_date) AS last_date FROM priced_bars GROUP BY ALL)
    JOIN market_calendar ON is_open AND trade_date BETWEEN first_date AND last_date
)
SELECT grid.*, bar.trade_date AS source_date, adj_close, (grid.trade_date - bar.trade_date)::INT AS age_days
FROM grid ASOF JOIN priced_bars AS bar ON bar.instrument_id = grid.instrument_id AND bar.trade_date <= grid.trade_date
