WITH grid AS (
    SELECT instrument_id, trade_date,
        (instrument_id, trade_date) IN (SELECT (instrument_id, trade_date) FROM traded_rows) AS has_bar
    FROM (SELECT instrument_id, min(trade_date) AS first_date, max(trade_date) AS last_date FROM traded_rows GROUP BY ALL)
    JOIN market_calendar ON is_open AND trade_date BETWEEN first_date AND last_date
)
SELECT instrument_id, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_sessions,
    count(*) FILTER (trade_date NOT IN (SELECT trade_date FROM traded_rows)) AS market_wide_sessions
FROM (SELECT *, count(*) FILTER (has_bar) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS bars_so_far FROM grid)
WHERE NOT has_bar
GROUP BY instrument_id, bars_so_far
