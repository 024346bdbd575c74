WITH RECURSIVE passes (snapshot_date, pass_no, kept) AS (
    SELECT snapshot_date, 1, list(ret_20d) FROM member_features WHERE ret_20d IS NOT NULL GROUP BY snapshot_date
    UNION ALL
    SELECT snapshot_date, pass_no + 1, remaining
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    )
    WHERE deviation >= 1e-9 AND len(remaining) < len(kept)
), moments AS (
    SELECT snapshot_date, pass_no, list_min(kept) AS low, list_max(kept) AS high, list_avg(kept) AS mean,
        list_stddev_samp(kept) AS deviation
    FROM passes
)
SELECT snapshot_date, instrument_id, ret_20d,
    (min(pass_no - 1) FILTER (ret_20d NOT BETWEEN low AND high))::INT AS dropped_in_round,
    last(CASE WHEN deviation >= 1e-9 THEN (ret_20d - mean) / deviation END ORDER BY pass_no) AS clipped_score
FROM member_features JOIN moments USING (snapshot_date)
WHERE ret_20d IS NOT NULL
GROUP BY snapshot_date, instrument_id, ret_20d
