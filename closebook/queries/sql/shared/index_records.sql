-- The good index records, typed.
SELECT payload_id, position, request_date, is_clean, arrival,
    fields['trade_date']::DATE AS trade_date, fields['index_code'] AS index_code, fields['index_name'] AS index_name,
    fields['index_family'] AS index_family,
    fields['open']::DOUBLE AS open, fields['high']::DOUBLE AS high, fields['low']::DOUBLE AS low,
    fields['close']::DOUBLE AS close, fields['volume']::BIGINT AS volume, fields['turnover']::DOUBLE AS turnover
FROM usable_records
WHERE api_name = 'index_daily'
