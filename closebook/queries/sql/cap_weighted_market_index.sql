SELECT *, 1000 * product(1 + index_return) OVER (PARTITION BY market_code ORDER BY trade_date) AS index_level
FROM (
    SELECT market_code, trade_date, count(*) AS constituents, weighted_avg(daily_return, weight) AS index_return,
        max(weight) / sum(weight) AS top_weight
    FROM (SELECT *, lag(market_cap) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS weight FROM priced_bars)
    WHERE weight > 0
    GROUP BY market_code, trade_date
)
