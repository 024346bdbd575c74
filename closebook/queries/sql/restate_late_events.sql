WITH adjusting AS (
    SELECT *, coalesce(effective_date, ex_date) AS event_date FROM merged_events WHERE clean_only AND moves_factor AND ratio_value > 0
)
SELECT bar.instrument_id, trade_date, factor AS old_factor,
    round(coalesce(product(ratio_value::DOUBLE ORDER BY event_date), 1)::DECIMAL(38, 13), 10)::TEXT::DOUBLE
        AS new_factor,
    event_count AS old_event_count, count(event_date)::INT AS new_event_count, close * new_factor AS new_adj_close
FROM adjusted_bars AS bar LEFT JOIN adjusting ON adjusting.instrument_id = bar.instrument_id AND event_date <= trade_date
GROUP BY bar.instrument_id, trade_date, factor, event_count, close
HAVING abs(new_factor - old_factor) > 1e-9 OR new_event_count <> old_event_count
