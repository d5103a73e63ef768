-- Every listed lot with its offers counted and the last of them.
WITH lots AS (SELECT DISTINCT lot_id, seller, listed_at FROM lot_listings),
offers AS (SELECT DISTINCT offer_id, lot_id, offered_at, lower(outcome) AS outcome, sellingprice FROM lot_outcomes),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY lot_id) AS offers,
         row_number() OVER (PARTITION BY lot_id ORDER BY offered_at DESC, offer_id DESC) AS place
  FROM offers
)
SELECT lots.lot_id, seller, listed_at, coalesce(offers, 0) AS offers, offered_at AS last_offered_at,
       outcome AS last_outcome, CASE WHEN outcome = 'sold' THEN sellingprice END AS sold_price
FROM lots LEFT JOIN ranked ON lots.lot_id = ranked.lot_id AND place = 1
