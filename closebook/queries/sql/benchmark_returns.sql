SELECT *, coalesce(index_code <> lag(index_code) OVER series, false) AS code_changed,
    close / nullif(lag(close) OVER series, 0) - 1 AS bench_ret_1d,
    close / nullif(lag(close, 20) OVER series, 0) - 1 AS bench_ret_20d
FROM family_closes
WHERE index_family IN ('KOSPI', 'KOSDAQ', 'KOSPI200', 'SECTOR')
WINDOW series AS (PARTITION BY index_family ORDER BY trade_date)
