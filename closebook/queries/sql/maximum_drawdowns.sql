WITH falls AS (
    SELECT *, max(p) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS peak, 1 - p / peak AS drawdown
    FROM (SELECT instrument_id, trade_date, round(adj_close, 6) AS p FROM adjusted_bars)
    WHERE p > 0
), troughs AS (
    SELECT DISTINCT ON (instrument_id) instrument_id, trade_date AS trough_date, peak AS top
    FROM falls
    WHERE drawdown > 0
    ORDER BY round(drawdown, 9) DESC, trade_date
)
SELECT instrument_id, max(drawdown) AS max_drawdown, min(trade_date) FILTER (p = top) AS peak_date, trough_date,
    min(trade_date) FILTER (trade_date > trough_date AND p >= top) AS recovery_date,
    last(drawdown ORDER BY trade_date) AS current_drawdown
FROM falls LEFT JOIN troughs USING (instrument_id)
GROUP BY instrument_id, trough_date
