SELECT DISTINCT * FROM traded_rows WHERE trade_date BETWEEN '2024-11-01' AND '2025-05-31'
