-- Each payload of the five APIs with its outcome and, if that is ok, its list.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM (
        FROM security_feed WHERE api_name IN ('daily_price', 'instrument_master', 'corporate_actions')
        UNION ALL
        FROM market_feed WHERE api_name IN ('index_daily', 'calendar_range')
    )
), opened AS (
    SELECT *,
        CASE WHEN json_type(doc) = 'ARRAY' THEN doc
             WHEN api_name = 'corporate_actions' AND json_type(doc, '$.list') = 'ARRAY' THEN json_extract(doc, '$.list')
             WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data') END AS list,
        CASE WHEN doc IS NULL THEN 'invalid_json'
             WHEN api_name = 'corporate_actions' AND (doc ->> '$.status') <> '000' THEN 'refused'
             WHEN list IS NULL THEN 'bad_shape'
             ELSE 'ok' END AS outcome
    FROM parsed
)
SELECT api_name, request_date, payload_id, outcome,
    CASE WHEN outcome = 'refused'
         THEN coalesce(nullif(doc ->> '$.message', ''), nullif(doc ->> '$.msg', ''), 'unknown error') END AS refusal_message,
    CASE WHEN outcome = 'ok' THEN json_extract(list, '$[*]') END AS elements
FROM opened
