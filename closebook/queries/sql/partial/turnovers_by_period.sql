-- The values whose percentiles approx_turnover_percentiles estimates.
SELECT market_code, period, list(turnover) AS turnovers
FROM (SELECT *, unnest([strftime(trade_date, '%Y-%m'), 'ALL']) AS period FROM current_bars)
WHERE turnover IS NOT NULL
GROUP BY ALL
