SELECT instrument_id, min(trade_date) AS run_start, max(trade_date) AS run_end, count(*) AS bars, close,
    count(*) FILTER (volume = 0) AS zero_volume_bars, max(trade_date) = max(last_date) AS is_ongoing
FROM (
    SELECT *, max(trade_date) OVER (PARTITION BY instrument_id) AS last_date,
        row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date)
            - row_number() OVER (PARTITION BY instrument_id, close ORDER BY trade_date) AS stretch
    FROM current_bars
)
GROUP BY instrument_id, close, stretch
HAVING count(*) >= 5
