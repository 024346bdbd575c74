-- What sync_instrument_master returns, with null in the place of the ids that it gives out.
WITH sent AS (
    FROM instrument_records
    WHERE is_clean
    QUALIFY arrival = max(arrival) OVER (PARTITION BY symbol, market_code, asset_type)
)
SELECT * EXCLUDE (created_at, updated_at), 'kept' AS merge_action
FROM instrument_master ANTI JOIN sent USING (symbol, market_code, asset_type)
UNION ALL BY NAME
SELECT symbol, market_code, asset_type, instrument_id, sent.name_kr, sent.listing_status, sent.is_tradable,
    coalesce(base_currency, 'KRW') AS base_currency, sent.listing_date, sent.delisting_date,
    if(instrument_id IS NULL, 'inserted', 'updated') AS merge_action
FROM sent LEFT JOIN instrument_master USING (symbol, market_code, asset_type)
