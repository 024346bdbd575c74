-- The stored adjustments that show in the share count, which infer_missing_actions should find if they are held back.
SELECT instrument_id, trade_date, factor / lag(factor) OVER series AS ratio
FROM priced_bars
WINDOW series AS (PARTITION BY instrument_id ORDER BY trade_date)
QUALIFY abs(ln(ratio)) > 0.01 AND abs(shares_outstanding / lag(shares_outstanding) OVER series / ratio - 1) < 0.001
