-- One close per index family and date.
SELECT DISTINCT ON (index_family, trade_date) index_family, trade_date, index_code, close
FROM index_daily
ORDER BY index_family, trade_date, index_code, ingested_at DESC, close DESC
