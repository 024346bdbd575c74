-- The good instrument records, typed.
SELECT payload_id, position, request_date, is_clean, arrival,
    fields['symbol'] AS symbol, fields['name_kr'] AS name_kr, fields['market_code'] AS market_code,
    fields['asset_type'] AS asset_type, fields['listing_status'] AS listing_status,
    fields['is_tradable']::BOOLEAN AS is_tradable, fields['listing_date']::DATE AS listing_date,
    fields['delisting_date']::DATE AS delisting_date, coalesce(fields['is_etf']::BOOLEAN, false) AS is_etf,
    fields['underlying_index'] AS underlying_index, fields['etf_category'] AS etf_category,
    fields['leverage_type'] AS leverage_type, fields['management_company'] AS management_company,
    fields['expense_ratio']::DECIMAL(10, 4) AS expense_ratio
FROM usable_records
WHERE api_name = 'instrument_master'
