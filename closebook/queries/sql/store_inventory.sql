WITH filed AS (
    SELECT *, prefix
        || regexp_replace(regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '[^\w-]', '_', 'g')
        || strftime(trade_date, '/year=%Y/month=%m') AS folder
    FROM (
        SELECT 'daily_price_raw/market_code=' AS prefix, market_code AS value, instrument_id::TEXT AS id, trade_date FROM daily_price_raw
        UNION ALL
        SELECT 'index_daily/index_family=', index_family, index_code, trade_date FROM index_daily
    )
), folders AS (
    SELECT folder, count(*) AS row_count, count(DISTINCT id) AS series, count(DISTINCT trade_date) AS dates,
        min(trade_date) AS first_date, max(trade_date) AS last_date, list(DISTINCT trade_date) AS held
    FROM filed
    GROUP BY folder
)
SELECT * EXCLUDE (held), (
    SELECT count(*) FROM market_calendar
    WHERE is_open AND last_day(trade_date) = last_day(first_date) AND NOT list_contains(held, trade_date)
) AS missing_open_dates
FROM folders
