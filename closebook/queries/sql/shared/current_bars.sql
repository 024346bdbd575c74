-- The latest version of each instrument's bar on each date.
FROM traded_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY instrument_id, trade_date
    ORDER BY ingested_at DESC, market_code DESC, open DESC, high DESC, low DESC, close DESC, volume DESC,
        turnover DESC NULLS LAST, market_cap DESC NULLS LAST, shares_outstanding DESC NULLS LAST, data_source DESC
)
