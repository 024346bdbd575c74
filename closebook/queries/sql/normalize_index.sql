SELECT * EXCLUDE (is_clean, arrival) FROM index_records
