SELECT api_name, payload_id, request_date, outcome,
    coalesce(len(list_filter(elements, lambda element: json_type(element) = 'OBJECT')), 0) AS record_count,
    coalesce(len(elements), 0) - record_count AS dropped_count, refusal_message
FROM landed_payloads
