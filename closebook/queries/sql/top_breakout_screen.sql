SELECT snapshot_date,
    (row_number() OVER (day ORDER BY round(relative_strength_vs_benchmark, 9) DESC, instrument_id))::INT AS place,
    instrument_id, symbol, relative_strength_vs_benchmark, adv_20d, count(*) OVER day AS candidates
FROM member_strength
WHERE breakout_20d AND relative_strength_vs_benchmark IS NOT NULL
WINDOW day AS (PARTITION BY snapshot_date)
QUALIFY place <= 20
