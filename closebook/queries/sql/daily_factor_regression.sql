-- Fitted in two steps: what momentum does not explain of volatility is regressed on first.
WITH cases AS (
    SELECT snapshot_date, ret_60d AS x, vol_20d AS z, later.adj_close / member.adj_close - 1 AS y
    FROM member_features AS member
    JOIN priced_bars AS later ON later.instrument_id = member.instrument_id AND later.bar_no = member.bar_no + 1
    WHERE ret_60d IS NOT NULL AND vol_20d IS NOT NULL
), partial AS (
    SELECT *, z - regr_slope(z, x) OVER (PARTITION BY snapshot_date) * x AS z_rest FROM cases
), first_step AS (
    SELECT *, nullif(regr_slope(y, nullif(z_rest, 'nan')) OVER (PARTITION BY snapshot_date), 'nan') AS on_z FROM partial
), second_step AS (
    SELECT *, regr_slope(y - on_z * z, x) OVER (PARTITION BY snapshot_date) AS on_x FROM first_step
)
SELECT snapshot_date, count(*) AS cases, avg(y - on_x * x - on_z * z) AS intercept, max(on_x) AS momentum_return,
    max(on_z) AS volatility_return, 1 - var_pop(y - on_x * x - on_z * z) / nullif(var_pop(y), 0) AS r_squared
FROM second_step
GROUP BY snapshot_date
HAVING count(*) >= 4
