SELECT * EXCLUDE (is_clean, arrival, instrument_id) RENAME (label AS event_type) FROM action_records
