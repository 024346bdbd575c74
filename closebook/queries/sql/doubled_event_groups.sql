WITH RECURSIVE valued AS (
    SELECT event_id, instrument_id, canonical_type, event_date, (instrument_id, canonical_type, ratio_value, cash_value)::TEXT AS likeness
    FROM typed_events
    WHERE event_date IS NOT NULL AND (ratio_value IS NOT NULL OR cash_value IS NOT NULL)
), reached (event_id, likeness, other_id, other_date) AS (
    SELECT event_id, likeness, event_id, event_date FROM valued
    UNION
    SELECT reached.event_id, likeness, valued.event_id, event_date
    FROM reached JOIN valued USING (likeness)
    WHERE abs(event_date - other_date) <= 7
)
SELECT event_id, instrument_id, canonical_type, event_date, min(other_id) AS group_id, count(*) AS group_size,
    event_id = max(other_id) AS is_newest
FROM valued JOIN reached USING (event_id)
GROUP BY event_id, instrument_id, canonical_type, event_date
HAVING count(*) > 1
