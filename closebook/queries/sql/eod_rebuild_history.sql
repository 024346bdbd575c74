WITH bars AS (
    SELECT instrument_id, trade_date, included_flag,
        lag(adj_close, 60) OVER series <> 0 AND date_diff('month', lag(trade_date, 60) OVER series, trade_date) <= 6 AS warm,
        adj_close >= max(adj_close) OVER (series ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
            AND date_diff('month', lag(trade_date, 20) OVER series, trade_date) <= 6 AS breakout
    FROM adjusted_bars
    LEFT JOIN (SELECT instrument_id, bar_no, included_flag FROM universe_rows) USING (instrument_id, bar_no)
    WHERE trade_date NOT IN (SELECT trade_date FROM price_faults WHERE fails)
    WINDOW series AS (PARTITION BY instrument_id ORDER BY trade_date)
), counts AS (
    SELECT trade_date, count(instrument_id) AS adjusted_rows, count(included_flag) AS candidates,
        count(*) FILTER (included_flag) AS feature_rows, count(*) FILTER (included_flag AND warm) AS warmed_up_rows,
        count(*) FILTER (included_flag AND breakout) AS breakout_rows
    FROM accountable_dates LEFT JOIN bars USING (trade_date)
    GROUP BY trade_date
)
SELECT trade_date,
    CASE WHEN fails THEN 'validate_daily_market_data'
         WHEN adjusted_rows = 0 THEN 'build_price_adjustment_factor'
         WHEN candidates = 0 THEN 'build_universe_snapshot'
         WHEN feature_rows = 0 THEN 'build_feature_snapshot' END AS failed_job,
    adjusted_rows, candidates AS universe_rows, feature_rows, warmed_up_rows, breakout_rows,
    feature_rows > 0 AND trade_date IN (SELECT trade_date FROM market_calendar) AND coalesce(synced, false) AS research_ready
FROM counts LEFT JOIN price_faults USING (trade_date) LEFT JOIN newest_syncs USING (trade_date)
