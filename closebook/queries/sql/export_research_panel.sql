-- Bars of dates that fail a check are no history. Each list holds a bar's own history, newest bar first.
WITH histories AS (
    SELECT *, list(trade_date) OVER recent AS dates,
        list_reverse(list(adj_close) OVER recent) AS prices, list_reverse(list(turnover) OVER recent) AS turnovers
    FROM adjusted_bars
    WHERE trade_date NOT IN (SELECT trade_date FROM price_faults WHERE fails)
    WINDOW recent AS (PARTITION BY instrument_id ORDER BY trade_date ROWS 60 PRECEDING)
), cut AS (
    SELECT *, len(list_filter(dates, lambda d: date_diff('month', d, trade_date) <= 6)) AS n,
        prices[1:n] AS p, turnovers[1:least(n, 20)] AS t
    FROM histories
), bars AS (
    SELECT *, list_transform(range(1, 21), lambda i: p[i] / nullif(p[i + 1], 0) - 1) AS r FROM cut
), benchmarks AS (
    SELECT trade_date, close / nullif(lag(close, 20) OVER (ORDER BY trade_date), 0) - 1 AS benchmark
    FROM family_closes
    WHERE index_family = 'KOSPI'
    QUALIFY date_diff('month', lag(trade_date, 20) OVER (ORDER BY trade_date), trade_date) <= 6
)
SELECT snapshot_date, instrument_id, symbol, name_kr, bars.market_code, if(bars.market_code = 'ETF', 'ETF', 'COMMON') AS asset_type,
    adj_open, adj_high, adj_low, bars.adj_close, volume, turnover, market_cap,
    p[1] / nullif(p[6], 0) - 1 AS ret_5d, p[1] / nullif(p[21], 0) - 1 AS ret_20d, p[1] / nullif(p[61], 0) - 1 AS ret_60d,
    CASE WHEN list_count(r) = 20 THEN list_stddev_samp(r) END AS vol_20d,
    CASE WHEN list_count(t) = 20 THEN list_avg(t) END AS adv_20d,
    n > 20 AND p[1] >= list_max(p[2:21]) AS breakout_20d, ret_20d - benchmark AS relative_strength_vs_benchmark
FROM bars
JOIN universe_rows USING (instrument_id, bar_no)
LEFT JOIN benchmarks USING (trade_date)
WHERE included_flag AND trade_date IN (SELECT trade_date FROM market_calendar JOIN newest_syncs USING (trade_date) WHERE synced)
