SELECT * EXCLUDE (is_clean, arrival, instrument_id) FROM price_records
