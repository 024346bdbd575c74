-- The good disclosure records, typed, with the instrument that each maps to, if any.
SELECT sent.*, instrument_id
FROM (
    SELECT payload_id, position, request_date, is_clean, arrival,
        fields['symbol'] AS symbol, fields['event_type'] AS label, fields['announce_date']::DATE AS announce_date,
        fields['ex_date']::DATE AS ex_date, fields['effective_date']::DATE AS effective_date,
        fields['ratio_value']::DECIMAL(20, 10) AS ratio_value, fields['cash_value']::DECIMAL(20, 4) AS cash_value
    FROM usable_records
    WHERE api_name = 'corporate_actions'
) AS sent
LEFT JOIN preferred_ids USING (symbol)
