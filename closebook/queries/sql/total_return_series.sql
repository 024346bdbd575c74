WITH paid AS (
    SELECT *, coalesce((
        SELECT sum(cash_value)::DOUBLE FROM typed_events
        WHERE canonical_type = 'DIVIDEND_CASH' AND cash_value > 0 AND instrument_id = bar.instrument_id
            AND ex_date > previous_date AND ex_date <= trade_date
    ), 0) AS dividend
    FROM priced_bars AS bar
), returns AS (
    SELECT instrument_id, trade_date, dividend,
        (close + dividend) * factor / lag(adj_close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS total_return
    FROM paid
)
SELECT *, 100 * coalesce(product(1 + total_return) OVER (PARTITION BY instrument_id ORDER BY trade_date), 1) AS return_index
FROM returns
