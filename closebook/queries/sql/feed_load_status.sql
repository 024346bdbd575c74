WITH loadable AS (
    SELECT api_name, request_date, count(*) AS loaded, count(*) FILTER (is_etf) AS funds
    FROM (
        SELECT 'daily_price' AS api_name, request_date, is_clean, false AS is_etf FROM price_records WHERE instrument_id IS NOT NULL
        UNION ALL SELECT 'corporate_actions', request_date, is_clean, false FROM action_records WHERE instrument_id IS NOT NULL
        UNION ALL SELECT 'instrument_master', request_date, is_clean, is_etf FROM instrument_records
        UNION ALL SELECT 'index_daily', request_date, is_clean, false FROM index_records
        UNION ALL SELECT 'calendar_range', request_date, is_clean, false FROM calendar_records
    )
    WHERE is_clean
    GROUP BY ALL
)
SELECT api_name, request_date, payloads, bad_payloads, records, bad_records,
    coalesce(loaded, 0) AS row_count, coalesce(funds, 0) AS etf_count,
    CASE WHEN NOT is_clean OR row_count = 0 AND api_name IN ('daily_price', 'index_daily') THEN 'FAILED'
         WHEN row_count = 0 OR api_name = 'daily_price' AND row_count < records THEN 'WARNING'
         ELSE 'SUCCESS' END AS status
FROM counted_loads LEFT JOIN loadable USING (api_name, request_date)
