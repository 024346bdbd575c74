SELECT trade_date, if(research_ready, 'unsynced', 'not_ready') AS reason, sync_status,
    (row_number() OVER (ORDER BY trade_date))::INT AS run_order
FROM market_calendar LEFT JOIN research_ready_status USING (trade_date) LEFT JOIN newest_syncs USING (trade_date)
WHERE is_open AND (research_ready AND upper(sync_status) IN ('SUCCESS', 'WARNING')) IS NOT TRUE
