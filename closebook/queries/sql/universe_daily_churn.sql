WITH dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM universe_rows)
), earlier AS (
    SELECT dates.snapshot_date, instrument_id, true AS was_member
    FROM dates JOIN universe_rows ON universe_rows.snapshot_date = previous_date AND included_flag
)
SELECT snapshot_date, previous_date, count(*) FILTER (included_flag) AS members,
    count(*) FILTER (included_flag AND was_member) AS stayed, count(*) FILTER (included_flag AND was_member IS NULL) AS entered,
    count(*) FILTER (NOT included_flag AND was_member) AS left_excluded, count(*) FILTER (included_flag IS NULL) AS left_missing,
    stayed / nullif(count(*) FILTER (included_flag OR was_member), 0) AS overlap
FROM universe_rows FULL JOIN earlier USING (snapshot_date, instrument_id) JOIN dates USING (snapshot_date)
GROUP BY snapshot_date, previous_date
