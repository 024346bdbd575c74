-- Each date's disclosure sync with the highest id.
SELECT DISTINCT ON (target_date) target_date AS trade_date, ingest_run_id, status AS sync_status,
    status IN ('SUCCESS', 'WARNING') AS synced
FROM ingestion_run
WHERE job_name = 'sync_corporate_action_events'
ORDER BY target_date, ingest_run_id DESC
