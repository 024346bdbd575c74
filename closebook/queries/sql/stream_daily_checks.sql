SELECT * EXCLUDE (fails),
    CASE WHEN fails THEN 'FAILED'
         WHEN price_rows / nullif((SELECT count(*) FROM active_master), 0) >= 0.9 THEN 'SUCCESS'
         ELSE 'WARNING' END AS status
FROM price_faults
