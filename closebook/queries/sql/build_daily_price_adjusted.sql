SELECT trade_date, instrument_id, if(market_code = 'ETF', 'ETF', 'COMMON') AS asset_type,
    adj_open, adj_high, adj_low, adj_close, factor AS adjustment_factor,
    'v1_corporate_action' AS adjustment_version, 'RAW' AS source_price_type
FROM adjusted_bars
