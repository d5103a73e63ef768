-- One row per lot number.
SELECT DISTINCT lot_id, listed_at, year, make, model, trim, body, transmission, vin, state, condition,
       odometer, color, interior, seller, mmr
FROM lot_listings
