SELECT * EXCLUDE (raw_payload, created_at, updated_at), coalesce(effective_date, ex_date) AS event_date
FROM corporate_action_event
WHERE event_date <= '2025-05-30' AND instrument_id IN (SELECT instrument_id FROM traded_rows)
