-- The points that instrument_style_clusters groups.
SELECT instrument_id, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility,
    ln(1 + avg(if(turnover > 0, turnover, 0))) AS log_turnover
FROM priced_bars
WHERE abs(round(daily_return, 9)) <= 0.3
GROUP BY instrument_id
HAVING count(*) >= 60
