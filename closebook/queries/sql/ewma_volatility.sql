WITH RECURSIVE returns AS MATERIALIZED (
    SELECT instrument_id, trade_date, priced_no, daily_return FROM priced_bars
), smoothed AS (
    SELECT *, daily_return * daily_return AS variance, NULL::DOUBLE AS earlier FROM returns WHERE priced_no = 2
    UNION ALL
    SELECT returns.*, 0.94 * variance + 0.06 * returns.daily_return * returns.daily_return, sqrt(variance)
    FROM smoothed JOIN returns ON returns.instrument_id = smoothed.instrument_id AND returns.priced_no = smoothed.priced_no + 1
)
SELECT instrument_id, trade_date, daily_return, sqrt(variance) AS ewma_volatility,
    CASE WHEN earlier >= 1e-9 THEN daily_return / earlier END AS shock
FROM smoothed
