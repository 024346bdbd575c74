-- The sets whose sizes approx_traded_instruments estimates.
SELECT market_code, date_trunc('month', trade_date)::DATE AS month, count(*) AS n, list(DISTINCT instrument_id) AS ids
FROM daily_price_raw
WHERE volume > 0
GROUP BY ALL
