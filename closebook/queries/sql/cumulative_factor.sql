SELECT instrument_id, count(*) AS stored_events,
    round(coalesce(product(ratio_value::DOUBLE) FILTER (adjusts AND event_date <= '2025-05-30'), 1)::DECIMAL(38, 13), 10)::TEXT::DOUBLE
        AS cumulative_factor,
    count(*) FILTER (adjusts AND event_date <= '2025-05-30') AS applied_events,
    min(event_date) FILTER (adjusts AND event_date > '2025-05-30') AS next_event_date
FROM typed_events
GROUP BY instrument_id
