SELECT market_code, date_trunc('week', trade_date)::DATE AS week_start, count(*) AS bars,
    count(DISTINCT instrument_id) AS instruments, sum(volume)::BIGINT AS volume, sum(turnover) AS turnover
FROM current_bars
GROUP BY ALL
