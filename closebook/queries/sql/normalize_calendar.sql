SELECT * EXCLUDE (is_clean, arrival) FROM calendar_records
