WITH bars AS (SELECT *, max(trade_date) OVER (PARTITION BY instrument_id) AS last_date FROM current_bars)
SELECT bar.instrument_id, trade_date, coalesce(product(ratio_value::DOUBLE), 1) AS later_ratio,
    open / later_ratio AS back_open, high / later_ratio AS back_high, low / later_ratio AS back_low,
    close / later_ratio AS back_close, volume * later_ratio AS back_volume
FROM bars AS bar
LEFT JOIN (FROM typed_events WHERE adjusts) AS event
    ON event.instrument_id = bar.instrument_id AND event_date > trade_date AND event_date <= last_date
GROUP BY bar.instrument_id, trade_date, open, high, low, close, volume
