SELECT trade_date AS target_date, 'sync_corporate_action_events' AS preflight_check_name,
    coalesce(nullif(upper(regexp_replace(sync_status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ''), 'MISSING') AS preflight_status,
    coalesce(synced, false) AS preflight_ready, ingest_run_id
FROM market_calendar LEFT JOIN newest_syncs USING (trade_date)
