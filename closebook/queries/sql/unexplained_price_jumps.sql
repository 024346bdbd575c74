SELECT bar.instrument_id, bar.trade_date, bar.previous_date, bar.close / earlier.close - 1 AS raw_return,
    bar.daily_return AS adjusted_return, bar.shares_outstanding / nullif(earlier.shares_outstanding, 0) AS share_ratio,
    CASE WHEN EXISTS (
            FROM typed_events
            WHERE adjusts AND instrument_id = bar.instrument_id AND event_date > bar.previous_date AND event_date <= bar.trade_date
         ) THEN 'wrong_event'
         WHEN share_ratio <> 1 THEN 'missing_event'
         WHEN bar.trade_date - bar.previous_date > 10 THEN 'after_gap'
         ELSE 'price' END AS suspect
FROM priced_bars AS bar
JOIN priced_bars AS earlier ON earlier.instrument_id = bar.instrument_id AND earlier.trade_date = bar.previous_date
WHERE abs(round(bar.daily_return, 9)) > 0.3
