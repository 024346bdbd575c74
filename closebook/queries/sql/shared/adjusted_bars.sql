-- The current bars with the product of all adjusting ratios up to their date, numbered per instrument.
-- The product is rounded as a decimal, because as a double an exact tie falls on either side.
SELECT *, open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, close * factor AS adj_close,
    row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS bar_no
FROM current_bars
JOIN (
    SELECT bar.instrument_id, trade_date, count(event_id)::INT AS event_count,
        round(coalesce(product(ratio_value::DOUBLE ORDER BY event_date), 1)::DECIMAL(38, 13), 10)::TEXT::DOUBLE
            AS factor
    FROM current_bars AS bar
    LEFT JOIN (FROM typed_events WHERE adjusts) AS event ON event.instrument_id = bar.instrument_id AND event_date <= trade_date
    GROUP BY ALL
) USING (instrument_id, trade_date)
