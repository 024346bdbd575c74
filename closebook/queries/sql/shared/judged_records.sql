-- Each record with its faults, and a map from field name to the field's value as normalised text.
WITH sent AS (
    SELECT api_name, request_date, payload_id, position, field, kind, required, priority,
        nullif(json_extract_string(element, '$.' || json_key), '') AS raw,
        json_type(element, '$.' || json_key) AS raw_type
    FROM landed_objects JOIN field_aliases USING (api_name)
), chosen AS (
    SELECT api_name, request_date, payload_id, position, field, kind, required,
        arg_min(raw, priority) FILTER (raw IS NOT NULL) AS given,
        arg_min(raw_type, priority) FILTER (raw IS NOT NULL) AS given_type
    FROM sent
    GROUP BY ALL
), typed AS (
    SELECT *,
        regexp_replace(given, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare,
        regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
        CASE field WHEN 'ratio_value' THEN 1e10 WHEN 'cash_value' THEN 1e16 WHEN 'expense_ratio' THEN 1e6
             ELSE 'inf'::DOUBLE END AS too_large,
        CASE
            WHEN kind = 'text' AND given_type NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN given
            WHEN kind = 'number' AND is_number AND abs(try_cast(bare AS DOUBLE)) < too_large THEN bare
            WHEN kind = 'integer' AND is_number THEN try_cast(trunc(try_cast(bare AS DECIMAL(38, 18))) AS BIGINT)::TEXT
            WHEN kind = 'flag' AND lower(bare) IN ('1', 'true', 'y', 'yes', 't') THEN 'true'
            WHEN kind = 'flag' AND lower(bare) IN ('0', 'false', 'n', 'no', 'f') THEN 'false'
            WHEN kind = 'date' AND regexp_full_match(bare, '\d{8}|\d{4}[-/]\d\d?[-/]\d\d?')
                THEN try_strptime(bare, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d'])::DATE::TEXT
            WHEN kind = 'time' THEN strftime(try_strptime(bare, ['%H:%M:%S', '%H:%M']), '%H:%M:%S')
        END AS value
    FROM chosen
)
SELECT api_name, request_date, payload_id, position,
    coalesce(list(field ORDER BY field) FILTER (required AND given IS NULL), []) AS missing_fields,
    coalesce(list(field ORDER BY field) FILTER (given IS NOT NULL AND value IS NULL), []) AS malformed_fields,
    len(missing_fields) + len(malformed_fields) = 0 AS is_good,
    map(list(field ORDER BY field), list(value ORDER BY field)) AS fields
FROM typed
GROUP BY api_name, request_date, payload_id, position
