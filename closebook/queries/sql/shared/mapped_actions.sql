-- The disclosures that map to an instrument, with their merge key.
SELECT *, canonical_type AS event_type, 'DART' AS source,
    (instrument_id, canonical_type, 'DART', announce_date, ex_date, effective_date)::TEXT AS merge_key
FROM action_records JOIN label_types USING (label)
WHERE instrument_id IS NOT NULL
