-- The preflight checks in the metadata of result entries.
FROM (
    SELECT log_id, coalesce(target_date::TEXT, '-') AS date_label, job_name,
        regexp_replace(doc ->> '$.preflight_check_name', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS check_name,
        coalesce(upper(doc ->> '$.preflight_status'), 'MISSING') AS preflight_status,
        coalesce(json_extract(doc, '$.preflight_ready')::TEXT = 'true', false) AS ready
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(metadata) THEN metadata::JSON END AS doc FROM run_log WHERE status <> 'RUNNING')
)
WHERE check_name <> ''
