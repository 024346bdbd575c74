-- Each date's price rows and what is wrong with them.
SELECT trade_date, count(*) AS price_rows, count(*) - count(DISTINCT instrument_id) AS surplus_rows,
    sum(len(list_filter([open, high, low, close, volume], lambda cell: cell < 0)))::BIGINT AS negative_cells,
    count(*) FILTER (high < open OR high < close OR high < low OR low > open OR low > close) AS bad_ohlc_rows,
    count(*) FILTER (make_timestamp(epoch_us(ingested_at))::DATE > trade_date) AS late_rows,
    surplus_rows + negative_cells + bad_ohlc_rows > 0 AS fails
FROM traded_rows
GROUP BY trade_date
