SELECT instrument_id, count(*) AS stored_events,
    round(coalesce(product(ratio_value::DOUBLE) FILTER (adjusts_on <= '2025-06-30'), 1)::DECIMAL(38, 13), 10)::TEXT::DOUBLE
        AS cumulative_factor,
    count(*) FILTER (adjusts_on <= '2025-06-30') AS applied_events,
    min(adjusts_on) FILTER (adjusts_on > '2025-06-30') AS next_event_date
FROM (
    SELECT *, CASE WHEN moves_factor AND ratio_value > 0 THEN coalesce(effective_date, ex_date) END AS adjusts_on
    FROM merged_events WHERE NOT clean_only
)
GROUP BY instrument_id
