SELECT snapshot_date, instrument_id, market_code, if(market_code = 'ETF', 'ETF', 'COMMON') AS asset_type, adj_close,
    turnover, exclusion_reason
FROM universe_rows JOIN (SELECT instrument_id, bar_no, turnover FROM adjusted_bars) USING (instrument_id, bar_no)
