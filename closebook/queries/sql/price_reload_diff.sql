WITH sent AS (
    FROM price_records
    WHERE is_clean AND instrument_id IS NOT NULL AND market_code IN ('KOSPI', 'KOSDAQ', 'ETF')
    QUALIFY arrival = max(arrival) OVER (PARTITION BY instrument_id, trade_date)
), compared AS (
    SELECT trade_date, instrument_id,
        CASE WHEN stored.close IS NULL THEN 'added' WHEN sent.close IS NULL THEN 'dropped' ELSE 'changed' END AS change,
        list_where(
            ['open', 'high', 'low', 'close', 'volume', 'turnover', 'market_cap', 'shares_outstanding'],
            [stored.open IS DISTINCT FROM sent.open, stored.high IS DISTINCT FROM sent.high,
             stored.low IS DISTINCT FROM sent.low, stored.close IS DISTINCT FROM sent.close,
             stored.volume IS DISTINCT FROM sent.volume, stored.turnover IS DISTINCT FROM sent.turnover,
             stored.market_cap IS DISTINCT FROM sent.market_cap,
             stored.shares_outstanding IS DISTINCT FROM sent.shares_outstanding]
        ) AS differing,
        stored.close AS old_close, sent.close AS new_close
    FROM current_bars AS stored FULL JOIN sent USING (trade_date, instrument_id)
)
SELECT * EXCLUDE (differing), if(change = 'changed', differing, []) AS changed_fields
FROM compared
WHERE len(differing) > 0 AND trade_date IN (SELECT trade_date FROM sent INTERSECT SELECT trade_date FROM current_bars)
