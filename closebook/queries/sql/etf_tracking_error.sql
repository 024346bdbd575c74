WITH funds AS (
    SELECT instrument_id, underlying_index, CASE leverage_type WHEN 'LEVERAGE' THEN 2 WHEN 'INVERSE' THEN -1 ELSE 1 END AS multiplier
    FROM etf_metadata
), levels AS (
    SELECT DISTINCT ON (index_name, trade_date) index_name AS underlying_index, trade_date, close AS level
    FROM index_daily
    ORDER BY index_code, ingested_at DESC, close DESC
), differences AS (
    SELECT instrument_id, adj_close / lag(adj_close) OVER series - 1 - multiplier * (level / lag(level) OVER series - 1) AS gap
    FROM funds JOIN priced_bars USING (instrument_id) JOIN levels USING (underlying_index, trade_date)
    WHERE level > 0
    WINDOW series AS (PARTITION BY instrument_id ORDER BY trade_date)
)
SELECT funds.*, count(gap) AS observations, avg(gap) AS tracking_difference, stddev_samp(gap) AS tracking_error
FROM funds LEFT JOIN differences USING (instrument_id)
GROUP BY ALL
