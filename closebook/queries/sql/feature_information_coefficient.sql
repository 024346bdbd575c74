WITH cases AS (
    SELECT member.*, round(later.adj_close / member.adj_close - 1, 9) AS outcome
    FROM member_features AS member
    JOIN priced_bars AS later ON later.instrument_id = member.instrument_id AND later.bar_no = member.bar_no + 5
), ranked AS (
    SELECT snapshot_date, feature_name,
        (rank() OVER (peers ORDER BY round(value, 9)) - rank() OVER (peers ORDER BY round(value, 9) DESC)) / 2 AS x,
        (rank() OVER (peers ORDER BY outcome) - rank() OVER (peers ORDER BY outcome DESC)) / 2 AS y
    FROM cases UNPIVOT (value FOR feature_name IN (ret_5d, ret_20d, ret_60d, vol_20d, adv_20d))
    WINDOW peers AS (PARTITION BY snapshot_date, feature_name)
)
SELECT snapshot_date, feature_name, count(*) AS pairs,
    CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM ranked
GROUP BY snapshot_date, feature_name
