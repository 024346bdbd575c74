WITH abnormal AS (
    SELECT instrument_id, priced_no, daily_return - avg(daily_return) OVER (PARTITION BY trade_date) AS excess
    FROM priced_bars WHERE priced_no > 1
), anchored AS (
    SELECT event.instrument_id, canonical_type, priced_no AS zero_no
    FROM typed_events AS event ASOF JOIN priced_bars AS bar ON bar.instrument_id = event.instrument_id AND trade_date >= event_date
    WHERE trade_date <= event_date + 7
)
SELECT *, sum(mean_abnormal_return) OVER (PARTITION BY canonical_type ORDER BY bar_offset) AS cumulative_abnormal_return
FROM (
    SELECT canonical_type, (priced_no - zero_no)::INT AS bar_offset, count(*) AS observations, avg(excess) AS mean_abnormal_return
    FROM anchored JOIN abnormal USING (instrument_id)
    WHERE abs(priced_no - zero_no) <= 10
    GROUP BY ALL
)
