-- The core features of every adjusted bar, each from a list of its own history, newest bar first.
WITH histories AS (
    SELECT instrument_id, trade_date, adj_close,
        list_reverse(list(adj_close) OVER recent) AS prices, list_reverse(list(turnover) OVER recent) AS turnovers,
        list(trade_date) OVER recent AS dates, date_trunc('month', trade_date) - INTERVAL 6 MONTH AS earliest
    FROM adjusted_bars
    WINDOW recent AS (PARTITION BY instrument_id ORDER BY trade_date ROWS 60 PRECEDING)
), cut AS (
    SELECT *, len(list_filter(dates, lambda d: d >= earliest)) AS n, prices[1:n] AS p, turnovers[1:least(n, 20)] AS t
    FROM histories
), moved AS (
    SELECT *, list_transform(range(1, 21), lambda i: p[i] / nullif(p[i + 1], 0) - 1) AS r FROM cut
)
SELECT instrument_id, trade_date, adj_close,
    p[1] / nullif(p[6], 0) - 1 AS ret_5d, p[1] / nullif(p[21], 0) - 1 AS ret_20d, p[1] / nullif(p[61], 0) - 1 AS ret_60d,
    CASE WHEN list_count(r) = 20 THEN list_stddev_samp(r) END AS vol_20d,
    CASE WHEN list_count(t) = 20 THEN list_avg(t) END AS adv_20d,
    n > 20 AND p[1] >= list_max(p[2:21]) AS breakout_20d
FROM moved
