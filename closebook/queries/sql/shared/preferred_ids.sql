SELECT DISTINCT ON (symbol) symbol, instrument_id
FROM instrument_master
ORDER BY symbol, listing_status = 'ACTIVE' DESC, is_tradable DESC, asset_type = 'COMMON' DESC, instrument_id
