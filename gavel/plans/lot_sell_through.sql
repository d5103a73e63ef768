-- Per dealer: lots listed, offered and sold, days to the sale and price against market value.
WITH l AS (SELECT DISTINCT lot_id, listed_at, seller, mmr FROM lot_listings),
o AS (SELECT * FROM lot_outcomes QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY offered_at DESC, offer_id DESC) = 1),
j AS (SELECT l.*, o.offered_at, coalesce(lower(o.outcome) = 'sold', false) AS sold, o.sellingprice FROM l LEFT JOIN o USING (lot_id))
SELECT seller, CAST(count(*) AS BIGINT) AS lots, CAST(count(offered_at) AS BIGINT) AS offered_lots, CAST(count(*) FILTER (sold) AS BIGINT) AS sold_lots,
       CAST(count(*) FILTER (sold) AS DOUBLE) / nullif(count(offered_at), 0) AS sold_share,
       avg(date_diff('microsecond', listed_at, offered_at)) FILTER (sold) / 86400e6 AS avg_days,
       avg(CAST(sellingprice AS DOUBLE) / mmr) FILTER (sold AND mmr > 0) AS avg_ratio
FROM j GROUP BY seller
