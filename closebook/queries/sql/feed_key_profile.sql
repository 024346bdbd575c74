WITH entries AS (
    SELECT api_name, request_date, json_key,
        '/' || replace(replace(json_key, '~', '~0'), '/', '~1') AS pointer,
        json_type(element, pointer) AS kind, json_extract_string(element, pointer) AS text
    FROM (SELECT *, unnest(list_distinct(json_keys(element))) AS json_key FROM landed_objects)
)
SELECT api_name, request_date, json_key, count(*) AS records,
    count(*) FILTER (kind = 'NULL' OR text = '') AS empty_values,
    count(*) FILTER (kind = 'VARCHAR' AND text <> '') AS text_values,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values,
    (api_name, json_key) IN (SELECT (api_name, json_key) FROM field_aliases) AS is_alias,
    min(request_date) OVER (PARTITION BY api_name, json_key) AS first_seen
FROM entries
GROUP BY api_name, request_date, json_key
