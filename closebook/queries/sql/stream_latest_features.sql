FROM bar_features QUALIFY trade_date = max(trade_date) OVER (PARTITION BY instrument_id)
