WITH sent AS (
    SELECT * EXCLUDE (payload_id, position, request_date, is_clean, arrival)
    FROM calendar_records
    WHERE is_clean
    QUALIFY arrival = max(arrival) OVER (PARTITION BY trade_date)
)
SELECT *, if(trade_date IN (SELECT trade_date FROM market_calendar), 'updated', 'inserted') AS merge_action FROM sent
UNION ALL BY NAME
SELECT * EXCLUDE (created_at, updated_at), 'kept' AS merge_action FROM market_calendar ANTI JOIN sent USING (trade_date)
