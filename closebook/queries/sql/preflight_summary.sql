SELECT coalesce(date_label, 'ALL') AS date_label, count(*) AS checks,
    count(*) FILTER (preflight_status = 'SUCCESS') AS success, count(*) FILTER (preflight_status = 'WARNING') AS warning,
    count(*) FILTER (preflight_status = 'MISSING') AS missing, count(*) FILTER (preflight_status = 'NOT_REQUIRED') AS not_required
FROM logged_checks
GROUP BY ROLLUP (logged_checks.date_label)
