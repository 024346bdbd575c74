-- The stored events with their event date and canonical type, and whether they adjust prices.
SELECT * EXCLUDE (spelling, meaning), coalesce(effective_date, ex_date) AS event_date,
    coalesce(meaning, nullif(trim(regexp_replace(spelling, '\W+', '_', 'g'), '_'), ''), 'UNKNOWN') AS canonical_type,
    coalesce(ratio_value > 0, false) AND canonical_type IN ('SPLIT', 'REVERSE_SPLIT', 'BONUS_ISSUE', 'RIGHTS_ISSUE') AS adjusts
FROM (
    SELECT *, upper(replace(regexp_replace(event_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'ß', 'ss')) AS spelling
    FROM corporate_action_event
)
LEFT JOIN type_aliases USING (spelling)
