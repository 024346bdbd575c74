-- The objects in the lists of the good payloads.
FROM (
    SELECT api_name, request_date, payload_id,
        (generate_subscripts(elements, 1) - 1)::INT AS position, unnest(elements) AS element
    FROM landed_payloads
)
WHERE json_type(element) = 'OBJECT'
