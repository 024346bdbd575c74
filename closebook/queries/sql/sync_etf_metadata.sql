WITH stored AS (
    SELECT symbol, market_code, asset_type, underlying_index, category, leverage_type, management_company, expense_ratio
    FROM etf_metadata JOIN instrument_master USING (instrument_id)
), sent AS (
    SELECT symbol, market_code, asset_type, underlying_index, etf_category, coalesce(leverage_type, 'NORMAL'),
        management_company, expense_ratio
    FROM instrument_records
    WHERE is_clean AND is_etf
    QUALIFY arrival = max(arrival) OVER (PARTITION BY symbol, market_code, asset_type)
)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN sent USING (symbol, market_code, asset_type)
UNION ALL
SELECT *, 'updated' FROM sent SEMI JOIN stored USING (symbol, market_code, asset_type)
UNION ALL
SELECT *, 'inserted' FROM sent ANTI JOIN stored USING (symbol, market_code, asset_type)
