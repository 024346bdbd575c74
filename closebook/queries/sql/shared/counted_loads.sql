-- Each load's payloads and records, and whether none of them is bad.
SELECT api_name, request_date, payloads, bad_payloads,
    coalesce(sent, 0) AS records, coalesce(bad, 0) AS bad_records, bad_payloads = 0 AND coalesce(bad, 0) = 0 AS is_clean
FROM (
    SELECT api_name, request_date, count(*) AS payloads, count(*) FILTER (outcome <> 'ok') AS bad_payloads
    FROM landed_payloads GROUP BY ALL
)
LEFT JOIN (
    SELECT api_name, request_date, count(*) AS sent, count(*) FILTER (NOT is_good) AS bad FROM judged_records GROUP BY ALL
) USING (api_name, request_date)
