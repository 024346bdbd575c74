WITH on_time AS (
    SELECT DISTINCT instrument_id, trade_date FROM traded_rows WHERE make_timestamp(epoch_us(ingested_at)) < trade_date + 1
), known AS (
    SELECT *, round(coalesce((
        SELECT product(ratio_value::DOUBLE ORDER BY event_date)
        FROM typed_events
        WHERE adjusts AND instrument_id = on_time.instrument_id AND event_date <= trade_date
            AND make_timestamp(epoch_us(created_at)) < trade_date + 1
    ), 1)::DECIMAL(38, 13), 10)::TEXT::DOUBLE AS factor
    FROM on_time
)
SELECT trade_date, instrument_id, coalesce(factor, 1) AS adjustment_factor, factor IS NULL AS factor_missing,
    close * adjustment_factor AS adj_close
FROM current_bars LEFT JOIN known USING (instrument_id, trade_date)
WHERE trade_date IN (SELECT trade_date FROM known)
