SELECT trade_date AS snapshot_date, instrument_id,
    CASE WHEN adj_close < 1000 THEN 'below_min_price'
         WHEN coalesce(turnover, 0) < 100000000 THEN 'below_min_turnover' END AS exclusion_reason,
    exclusion_reason IS NULL AS included_flag, instrument_id IN (SELECT instrument_id FROM active_master) AS is_survivor
FROM adjusted_bars AS bar
WHERE EXISTS (
    FROM instrument_listing_history
    WHERE instrument_id = bar.instrument_id AND effective_from <= trade_date AND coalesce(effective_to >= trade_date, true)
)
