SELECT instrument_id, trade_date, 'v1_corporate_action' AS factor_version, factor AS cumulative_factor,
    event_count AS derived_from_event_count, if(synced, 'SUCCESS', 'WARNING') AS run_status
FROM adjusted_bars LEFT JOIN newest_syncs USING (trade_date)
