-- The standard universe on every date.
SELECT trade_date AS snapshot_date, instrument_id, symbol, name_kr, bar.market_code, bar_no, adj_close,
    CASE WHEN adj_close < 1000 THEN 'below_min_price'
         WHEN coalesce(turnover, 0) < 100000000 THEN 'below_min_turnover' END AS exclusion_reason,
    exclusion_reason IS NULL AS included_flag
FROM adjusted_bars AS bar JOIN active_master USING (instrument_id)
