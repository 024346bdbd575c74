WITH outcomes AS (
    SELECT *, 0 = count(*) FILTER (status = 'FAILED') OVER (
        PARTITION BY batch_id ORDER BY ingest_run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS kept
    FROM (SELECT DISTINCT ON (batch_id, ingest_run_id) * FROM run_log WHERE status <> 'RUNNING' ORDER BY log_id DESC)
)
SELECT batch_id,
    CASE WHEN bool_or(outcomes.status = 'FAILED') THEN 'FAILED'
         WHEN bool_or(outcomes.status = 'WARNING') OR count(kept) = 0 THEN 'WARNING'
         ELSE 'SUCCESS' END AS status,
    count(*) FILTER (kept) AS results, count(*) FILTER (NOT kept) AS ignored_results,
    coalesce(sum(row_count) FILTER (kept), 0)::BIGINT AS total_rows,
    coalesce(sum(len(artifacts)) FILTER (kept), 0)::BIGINT AS artifact_count,
    max(job_name) FILTER (kept AND outcomes.status = 'FAILED') AS failed_job,
    max(target_date) FILTER (kept AND outcomes.status = 'FAILED') AS failed_date
FROM (SELECT DISTINCT batch_id FROM run_log) LEFT JOIN outcomes USING (batch_id)
GROUP BY batch_id
