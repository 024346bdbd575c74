FROM preferred_ids
