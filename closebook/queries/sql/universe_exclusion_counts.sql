SELECT trade_date AS snapshot_date,
    CASE WHEN bar.market_code = 'ETF' THEN 'etf_excluded'
         WHEN adj_close < 1000 THEN 'below_min_price'
         WHEN coalesce(turnover, 0) < 100000000 THEN 'below_min_turnover'
         WHEN listing_status <> 'ACTIVE' THEN 'listing_status_not_active'
         WHEN NOT is_tradable THEN 'not_tradable'
         ELSE 'included' END AS outcome,
    count(*) AS instruments, count(*) / sum(count(*)) OVER (PARTITION BY trade_date) AS share
FROM adjusted_bars AS bar JOIN instrument_master USING (instrument_id)
GROUP BY trade_date, outcome
