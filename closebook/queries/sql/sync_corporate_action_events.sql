SELECT * EXCLUDE (clean_only, moves_factor) FROM merged_events WHERE clean_only
