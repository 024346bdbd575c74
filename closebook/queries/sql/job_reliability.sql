SELECT run.job_name, date_trunc('month', make_timestamp(epoch_us(run.started_at)))::DATE AS month_start,
    count(*) AS runs, count(*) FILTER (run.status = 'FAILED') AS failed_runs,
    count(*) FILTER (run.finished_at IS NULL) AS unfinished_runs,
    median((epoch_us(run.finished_at) - epoch_us(run.started_at)) / 1e6) AS median_seconds,
    count(good.ingest_run_id) FILTER (run.status = 'FAILED') AS recovered_runs,
    avg((epoch_us(good.started_at) - epoch_us(run.started_at)) / 1e6) FILTER (run.status = 'FAILED') AS mean_recovery_seconds
FROM ingestion_run AS run
ASOF LEFT JOIN (FROM ingestion_run WHERE status IN ('SUCCESS', 'WARNING')) AS good
    ON good.job_name = run.job_name AND good.target_date = run.target_date AND good.ingest_run_id > run.ingest_run_id
GROUP BY ALL
