-- The good price records, typed, with the active instrument that each maps to, if any.
SELECT sent.*, instrument_id
FROM (
    SELECT payload_id, position, request_date, is_clean, arrival,
        fields['trade_date']::DATE AS trade_date, fields['symbol'] AS symbol, fields['market_code'] AS market_code,
        coalesce(fields['asset_type'], 'COMMON') AS asset_type,
        fields['open']::DOUBLE AS open, fields['high']::DOUBLE AS high, fields['low']::DOUBLE AS low,
        fields['close']::DOUBLE AS close, fields['volume']::BIGINT AS volume, fields['turnover']::DOUBLE AS turnover,
        fields['market_cap']::DOUBLE AS market_cap, fields['shares_outstanding']::BIGINT AS shares_outstanding
    FROM usable_records
    WHERE api_name = 'daily_price'
) AS sent
LEFT JOIN active_master USING (symbol, market_code, asset_type)
