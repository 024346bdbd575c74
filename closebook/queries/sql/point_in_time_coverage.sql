WITH slots AS (
    SELECT trade_date, unnest(['KOSPI', 'KOSDAQ', 'ETF']) AS market_code FROM market_calendar WHERE is_open
), listings AS (
    SELECT DISTINCT trade_date, market_code, instrument_id, true AS is_listed
    FROM slots JOIN instrument_listing_history USING (market_code)
    WHERE effective_from <= trade_date AND coalesce(effective_to >= trade_date, true)
), seen AS (
    FROM listings
    FULL JOIN (SELECT DISTINCT trade_date, market_code, instrument_id, true AS has_bar FROM daily_price_raw)
        USING (trade_date, market_code, instrument_id)
)
SELECT trade_date, market_code, count(is_listed) AS listed, count(*) FILTER (is_listed AND has_bar) AS covered,
    count(has_bar) - covered AS unlisted, covered / nullif(listed, 0) AS coverage, if(coverage >= 0.9, 'PASS', 'WARN') AS result
FROM slots LEFT JOIN seen USING (trade_date, market_code)
GROUP BY trade_date, market_code
