-- The members' features with their strength against the KOSPI benchmark.
SELECT member_features.*, ret_20d - benchmark AS relative_strength_vs_benchmark
FROM member_features
LEFT JOIN (
    SELECT trade_date, close / nullif(lag(close, 20) OVER (ORDER BY trade_date), 0) - 1 AS benchmark
    FROM family_closes
    WHERE index_family = 'KOSPI'
    QUALIFY date_diff('month', lag(trade_date, 20) OVER (ORDER BY trade_date), trade_date) <= 6
) ON trade_date = snapshot_date
