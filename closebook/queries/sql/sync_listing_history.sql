WITH stored AS (
    SELECT symbol, master.market_code, asset_type, effective_from, period.listing_status, effective_to, note
    FROM instrument_listing_history AS period JOIN instrument_master AS master USING (instrument_id)
), sent AS (
    SELECT symbol, market_code, asset_type,
        coalesce(record.listing_date, make_timestamp(epoch_us(created_at))::DATE, DATE '2025-07-01') AS effective_from,
        record.listing_status, record.delisting_date AS effective_to, 'synced_from_krx_provider' AS note
    FROM instrument_records AS record LEFT JOIN instrument_master USING (symbol, market_code, asset_type)
    WHERE is_clean
    QUALIFY arrival = max(arrival) OVER (PARTITION BY symbol, market_code, asset_type, effective_from)
)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN sent USING (symbol, market_code, asset_type, effective_from)
UNION ALL
SELECT *, 'updated' FROM sent SEMI JOIN stored USING (symbol, market_code, asset_type, effective_from)
UNION ALL
SELECT *, 'inserted' FROM sent ANTI JOIN stored USING (symbol, market_code, asset_type, effective_from)
