-- The canonical type of every label in the feed or the store.
SELECT label,
    coalesce(meaning, nullif(trim(regexp_replace(spelling, '\W+', '_', 'g'), '_'), ''), 'UNKNOWN') AS canonical_type
FROM (
    SELECT label, upper(replace(regexp_replace(label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'ß', 'ss')) AS spelling
    FROM (SELECT label FROM action_records UNION SELECT event_type FROM corporate_action_event)
)
LEFT JOIN type_aliases USING (spelling)
