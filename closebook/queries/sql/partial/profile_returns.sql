-- The returns from which market_factor_loadings and approx_correlated_pairs make their profiles.
SELECT instrument_id, trade_date, daily_return,
    instrument_id IN (SELECT instrument_id FROM instrument_master WHERE asset_type = 'COMMON') AS is_stock
FROM priced_bars
WHERE abs(round(daily_return, 9)) <= 0.3
WINDOW own AS (PARTITION BY instrument_id)
QUALIFY count(*) OVER own >= 60 AND stddev_samp(daily_return) OVER own > 1e-9
