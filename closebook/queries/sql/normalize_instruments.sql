SELECT * EXCLUDE (is_clean, arrival) FROM instrument_records
