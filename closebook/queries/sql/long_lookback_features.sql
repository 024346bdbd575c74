SELECT instrument_id, trade_date,
    adj_close / nullif(lag(adj_close, 120) OVER series, 0) - 1 AS ret_120d,
    adj_close / nullif(lag(adj_close, 250) OVER series, 0) - 1 AS ret_250d,
    CASE WHEN count(move) OVER recent = 60 THEN stddev_samp(move) OVER recent END AS vol_60d,
    CASE WHEN count(turnover) OVER recent = 60 THEN avg(turnover) OVER recent END AS adv_60d,
    bar_no > 250 AND adj_close >= max(adj_close) OVER (series ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS breakout_250d
FROM (
    SELECT *, adj_close / nullif(lag(adj_close) OVER (PARTITION BY instrument_id ORDER BY trade_date), 0) - 1 AS move
    FROM adjusted_bars
)
WINDOW series AS (PARTITION BY instrument_id ORDER BY trade_date), recent AS (series ROWS 59 PRECEDING)
