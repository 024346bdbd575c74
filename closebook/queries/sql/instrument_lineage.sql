WITH RECURSIVE names AS (
    FROM instrument_master UNPIVOT (value FOR kind IN (symbol, name_kr))
    WHERE NOT regexp_full_match(value, '[\s\v\x85\pZ]*')
), reached (instrument_id, other_id) AS (
    SELECT instrument_id, instrument_id FROM instrument_master
    UNION
    SELECT reached.instrument_id, there.instrument_id
    FROM reached JOIN names AS here ON here.instrument_id = other_id JOIN names AS there USING (kind, value)
)
SELECT instrument_id, lineage_id, count(*) OVER (PARTITION BY lineage_id) AS lineage_size,
    first_value(instrument_id) OVER (
        PARTITION BY lineage_id
        ORDER BY listing_status = 'ACTIVE' DESC, is_tradable DESC, asset_type = 'COMMON' DESC, instrument_id
    ) AS preferred_instrument_id,
    (row_number() OVER (PARTITION BY lineage_id ORDER BY listing_date NULLS FIRST, instrument_id))::INT AS generation
FROM instrument_master JOIN (SELECT instrument_id, min(other_id) AS lineage_id FROM reached GROUP BY ALL) USING (instrument_id)
