WITH periods AS (
    SELECT max(snapshot_date) AS rebalance_date, lead(max(snapshot_date)) OVER (ORDER BY max(snapshot_date)) AS next_date
    FROM member_features
    GROUP BY date_trunc('month', snapshot_date)
), holdings AS (
    SELECT *, 1 + 5 * (row_number() OVER (day ORDER BY round(ret_60d, 9), instrument_id) - 1) // count(*) OVER day AS fifth
    FROM member_features JOIN periods ON snapshot_date = rebalance_date
    WHERE ret_60d IS NOT NULL AND next_date IS NOT NULL
    WINDOW day AS (PARTITION BY rebalance_date)
), held AS (
    SELECT rebalance_date, fifth, next_date, bar.adj_close / holdings.adj_close - 1 AS gain,
        avg(gain) OVER (PARTITION BY rebalance_date) AS overall
    FROM holdings ASOF JOIN priced_bars AS bar ON bar.instrument_id = holdings.instrument_id AND trade_date <= next_date
)
SELECT rebalance_date, fifth::INT AS quintile, next_date, count(*) AS members, avg(gain) AS mean_return,
    avg(gain - overall) AS excess_return
FROM held
GROUP BY ALL
