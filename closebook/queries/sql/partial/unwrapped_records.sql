-- What unwrap_payloads returns, with each record in some other spelling of the same JSON.
SELECT * EXCLUDE (element), element::TEXT AS record FROM landed_objects
