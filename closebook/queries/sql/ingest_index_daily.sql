WITH loaded AS (
    SELECT * EXCLUDE (payload_id, position, request_date, is_clean, arrival), 'KRX' AS data_source, true AS newly_loaded
    FROM index_records
    WHERE is_clean
)
FROM loaded
UNION ALL
SELECT * EXCLUDE (ingested_at), false FROM index_daily ANTI JOIN loaded USING (trade_date)
