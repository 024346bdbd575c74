WITH daily AS (
    SELECT *, (symbol, market_code, asset_type) AS key,
        (name_kr, listing_status, is_tradable, listing_date, delisting_date) AS state
    FROM instrument_records
    WHERE is_clean
    QUALIFY arrival = max(arrival) OVER (PARTITION BY key, request_date)
), stretches AS (
    SELECT symbol, market_code, asset_type, name_kr, listing_status, is_tradable, listing_date, delisting_date, stretch,
        min(request_date) AS valid_from, count(*) AS days_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY request_date)
            - row_number() OVER (PARTITION BY key, state ORDER BY request_date) AS stretch
        FROM daily
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (stretch), (row_number() OVER life)::INT AS version_no, lead(valid_from) OVER life AS valid_to
FROM stretches
WINDOW life AS (PARTITION BY symbol, market_code, asset_type ORDER BY valid_from)
