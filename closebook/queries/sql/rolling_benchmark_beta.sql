WITH pairs AS (
    SELECT instrument_id, trade_date, adj_close / lag(adj_close) OVER series - 1 AS own,
        benchmark.close / lag(benchmark.close) OVER series - 1 AS market
    FROM priced_bars JOIN family_closes AS benchmark USING (trade_date)
    WHERE index_family = 'KOSPI' AND benchmark.close > 0
    WINDOW series AS (PARTITION BY instrument_id ORDER BY trade_date)
)
SELECT instrument_id, trade_date, nullif(regr_slope(own, market) OVER recent, 'nan') AS beta,
    nullif(corr(own, market) OVER recent, 'nan') AS correlation
FROM pairs
WINDOW recent AS (PARTITION BY instrument_id ORDER BY trade_date ROWS 59 PRECEDING)
QUALIFY count(own) OVER recent = 60
