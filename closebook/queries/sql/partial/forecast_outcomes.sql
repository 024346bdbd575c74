-- The cases that the three forecasts score, with their true outcomes and two of the baselines.
WITH ahead AS (
    SELECT instrument_id, bar_no,
        list(adj_close) OVER (series ROWS BETWEEN CURRENT ROW AND 20 FOLLOWING) AS p,
        list(included_flag) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS flags
    FROM universe_rows
    WINDOW series AS (PARTITION BY instrument_id ORDER BY bar_no)
)
SELECT snapshot_date, instrument_id, ret_60d, adv_20d,
    CASE WHEN p[21] > 0 THEN p[21] / p[1] - 1 END AS forward_return,
    CASE WHEN len(p) = 21 AND 0 NOT IN p[1:20]
         THEN list_stddev_samp(list_transform(range(1, 21), lambda i: p[i + 1] / p[i] - 1)) END AS realised_volatility,
    CASE WHEN len(flags) = 5 THEN false IN flags END AS exits
FROM member_features JOIN ahead USING (instrument_id, bar_no)
WHERE ret_5d + ret_20d + ret_60d + vol_20d + adv_20d IS NOT NULL AND snapshot_date >= '2025-01-01'
