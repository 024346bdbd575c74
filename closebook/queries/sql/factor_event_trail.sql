SELECT event_id, instrument_id, (row_number() OVER trail)::INT AS event_no, event_date, canonical_type, adjusts AS applied,
    product(if(adjusts, ratio_value::DOUBLE, 1)) OVER trail AS running_factor
FROM typed_events SEMI JOIN active_master USING (instrument_id)
WHERE event_date <= '2025-05-30'
WINDOW trail AS (PARTITION BY instrument_id ORDER BY effective_date NULLS LAST, ex_date NULLS LAST, event_id)
