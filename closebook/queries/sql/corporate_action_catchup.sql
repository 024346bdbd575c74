WITH failure AS (
    SELECT min(request_date) AS failed_on
    FROM counted_loads
    WHERE api_name = 'corporate_actions' AND NOT is_clean AND request_date BETWEEN '2025-06-01' AND '2025-06-30'
), mapped AS (
    SELECT *, arrival = min(arrival) OVER (PARTITION BY merge_key) AND merge_key NOT IN (
        SELECT (instrument_id, event_type, source, announce_date, ex_date, effective_date)::TEXT FROM corporate_action_event
    ) AS inserts
    FROM mapped_actions
    WHERE is_clean AND request_date >= '2025-06-01'
), unmapped AS (
    FROM action_records WHERE is_clean AND instrument_id IS NULL
), days AS (
    SELECT day::DATE AS target_date, day = failed_on AS failed,
        (SELECT count(*) FROM mapped WHERE request_date = day) AS mapped_count,
        (SELECT count(*) FROM mapped WHERE request_date = day AND inserts) AS inserted_count,
        (SELECT count(*) FROM mapped WHERE request_date = day AND NOT inserts) AS updated_count,
        (SELECT count(*) FROM unmapped WHERE request_date = day) AS skipped_unmapped_count,
        (SELECT coalesce(list(event_type || '=' || n ORDER BY event_type), [])
         FROM (SELECT event_type, count(*) AS n FROM mapped WHERE request_date = day GROUP BY ALL)) AS event_type_counts,
        (SELECT coalesce(list(DISTINCT symbol ORDER BY symbol)[:10], []) FROM unmapped WHERE request_date = day) AS unmapped_sample
    FROM generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY) AS spine (day)
    JOIN failure ON failed_on IS NULL OR day <= failed_on
)
SELECT * EXCLUDE (failed), CASE WHEN failed THEN 'FAILED' WHEN mapped_count > 0 THEN 'SUCCESS' ELSE 'WARNING' END AS status
FROM days
