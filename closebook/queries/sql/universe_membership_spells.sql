WITH spells AS (
    SELECT instrument_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshots,
        max(bar_no) + 1 AS bar_no
    FROM (
        SELECT *, bar_no - row_number() OVER (PARTITION BY instrument_id ORDER BY snapshot_date) AS stretch
        FROM universe_rows WHERE included_flag
    )
    GROUP BY instrument_id, stretch
)
SELECT instrument_id, (row_number() OVER (PARTITION BY instrument_id ORDER BY first_date))::INT AS spell_no,
    first_date, last_date, snapshots, snapshot_date AS exit_date, exclusion_reason AS exit_reason
FROM spells LEFT JOIN universe_rows USING (instrument_id, bar_no)
