SELECT * EXCLUDE (is_clean, arrival, symbol, label, canonical_type, merge_key) FROM mapped_actions WHERE is_clean
