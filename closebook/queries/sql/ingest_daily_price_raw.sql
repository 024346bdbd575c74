WITH loaded AS (
    SELECT trade_date, instrument_id, market_code, open, high, low, close, volume, turnover, market_cap,
        shares_outstanding, 'KRX' AS data_source, true AS newly_loaded
    FROM price_records
    WHERE is_clean AND instrument_id IS NOT NULL
)
FROM loaded
UNION ALL
SELECT * EXCLUDE (ingested_at), false FROM daily_price_raw ANTI JOIN loaded USING (trade_date)
