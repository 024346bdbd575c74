FROM instrument_master WHERE is_tradable AND listing_status = 'ACTIVE'
