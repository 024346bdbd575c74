SELECT * EXCLUDE (data_domain, created_at), count(*) OVER same AS runs,
    status NOT IN ('SUCCESS', 'WARNING') AND bool_or(status IN ('SUCCESS', 'WARNING')) OVER same AS hides_success
FROM ingestion_run
WHERE target_date IS NOT NULL
WINDOW same AS (PARTITION BY job_name, target_date)
QUALIFY ingest_run_id = max(ingest_run_id) OVER same
