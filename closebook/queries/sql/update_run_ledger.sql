WITH runs AS (
    SELECT * EXCLUDE (created_at) FROM ingestion_run
    UNION ALL BY NAME
    (SELECT DISTINCT ON (ingest_run_id)
        ingest_run_id, job_name, data_domain, target_date, attempt_no, logged_at AS started_at, 'RUNNING' AS status
     FROM run_log ANTI JOIN ingestion_run USING (ingest_run_id)
     ORDER BY log_id)
), outcomes AS (
    SELECT DISTINCT ON (ingest_run_id) ingest_run_id,
        CASE status WHEN 'SUCCESS' THEN 'SUCCESS' WHEN 'WARNING' THEN 'WARNING' WHEN 'PARTIAL' THEN 'WARNING' ELSE 'FAILED' END AS booked,
        logged_at, coalesce(row_count, 0) AS logged_rows, message
    FROM run_log
    WHERE status <> 'RUNNING'
    ORDER BY log_id DESC
)
FROM runs ANTI JOIN outcomes USING (ingest_run_id)
UNION ALL
SELECT runs.* REPLACE (
    booked AS status, logged_at AS finished_at, if(booked = 'FAILED', NULL, logged_rows) AS row_count,
    if(booked = 'SUCCESS', NULL, message) AS error_message
)
FROM runs JOIN outcomes USING (ingest_run_id)
