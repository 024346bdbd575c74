SELECT label, canonical_type, coalesce(meaning, canonical_type) AS factor_type,
    factor_type IN ('SPLIT', 'REVERSE_SPLIT', 'BONUS_ISSUE', 'RIGHTS_ISSUE') AS affects_factor,
    (SELECT count(*) FROM corporate_action_event WHERE event_type = known.label) AS stored_events,
    (SELECT count(*) FROM action_records WHERE label = known.label) AS feed_records
FROM label_types AS known LEFT JOIN type_aliases ON spelling = canonical_type
