-- What feed_record_rejects returns, without the JSON text, whose spelling is free.
SELECT * EXCLUDE (is_good, fields) FROM judged_records WHERE NOT is_good
