SELECT ingest_run_id, first(job_name ORDER BY log_id) AS job_name,
    min(logged_at) FILTER (status = 'RUNNING') AS started_at,
    last(logged_at ORDER BY log_id) FILTER (status <> 'RUNNING') AS finished_at,
    last(status ORDER BY log_id) FILTER (status <> 'RUNNING') AS result_status,
    CASE WHEN finished_at IS NULL THEN 'open' WHEN started_at IS NULL THEN 'no_start' ELSE 'finished' END AS state,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM run_log
GROUP BY ingest_run_id
