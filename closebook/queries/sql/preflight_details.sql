SELECT *, row_number() OVER (ORDER BY date_label, job_name, check_name, log_id) AS line_no FROM logged_checks
