-- The event table after merging the clean loads only, and after merging all good records.
WITH stored AS (
    SELECT *, (instrument_id, event_type, source, announce_date, ex_date, effective_date)::TEXT AS merge_key,
        unnest([true, false]) AS clean_only
    FROM typed_events
), sent AS (
    FROM (SELECT *, unnest([true, false]) AS clean_only FROM mapped_actions)
    WHERE is_clean OR NOT clean_only
    QUALIFY arrival = max(arrival) OVER (PARTITION BY clean_only, merge_key)
)
SELECT clean_only, stored.event_id AS stored_event_id,
    coalesce(sent.instrument_id, stored.instrument_id) AS instrument_id,
    coalesce(sent.event_type, stored.event_type) AS event_type, coalesce(sent.source, stored.source) AS source,
    coalesce(sent.announce_date, stored.announce_date) AS announce_date, coalesce(sent.ex_date, stored.ex_date) AS ex_date,
    coalesce(sent.effective_date, stored.effective_date) AS effective_date,
    if(arrival IS NULL, stored.ratio_value, sent.ratio_value) AS ratio_value,
    if(arrival IS NULL, stored.cash_value, sent.cash_value) AS cash_value,
    CASE WHEN arrival IS NULL THEN 'kept' WHEN stored.event_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action,
    coalesce(stored.canonical_type, (SELECT meaning FROM type_aliases WHERE spelling = sent.event_type), sent.event_type)
        IN ('SPLIT', 'REVERSE_SPLIT', 'BONUS_ISSUE', 'RIGHTS_ISSUE') AS moves_factor
FROM stored FULL JOIN sent USING (clean_only, merge_key)
