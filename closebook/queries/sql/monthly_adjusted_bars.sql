WITH months AS (
    SELECT instrument_id, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS bars,
        first(adj_open ORDER BY trade_date) AS adj_open, max(adj_high) AS adj_high, min(adj_low) AS adj_low,
        last(adj_close ORDER BY trade_date) AS adj_close, sum(volume)::BIGINT AS volume, sum(turnover) AS turnover
    FROM priced_bars
    GROUP BY ALL
)
SELECT months.*, months.adj_close / earlier.adj_close - 1 AS month_return
FROM months
LEFT JOIN months AS earlier
    ON earlier.instrument_id = months.instrument_id AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
