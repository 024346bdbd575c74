-- The good calendar records, typed.
SELECT payload_id, position, request_date, is_clean, arrival,
    fields['trade_date']::DATE AS trade_date, fields['is_open']::BOOLEAN AS is_open,
    coalesce(fields['market_scope'], 'KRX') AS market_scope, fields['open_time'] AS open_time,
    fields['close_time'] AS close_time, coalesce(fields['is_half_day']::BOOLEAN, false) AS is_half_day,
    fields['prev_trade_date']::DATE AS prev_trade_date, fields['next_trade_date']::DATE AS next_trade_date
FROM usable_records
WHERE api_name = 'calendar_range'
