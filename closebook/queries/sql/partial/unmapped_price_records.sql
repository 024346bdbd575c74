-- The good price records that a load or stream sets aside.
SELECT payload_id, position FROM price_records WHERE instrument_id IS NULL
