-- Past sales of the same make, model and model year, for every listed lot.
WITH l AS (SELECT DISTINCT lot_id, make, model, year, mmr FROM lot_listings),
s AS (
  SELECT make, model, year, count(*) AS comps, avg(sellingprice) AS p,
         avg(CASE WHEN mmr > 0 THEN CAST(sellingprice AS DOUBLE) / mmr END) AS r
  FROM auction_sales
  WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND sellingprice IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT l.lot_id, l.make, l.model, l.year, l.mmr, CAST(coalesce(s.comps, 0) AS BIGINT) AS comps,
       round(CAST(CAST(s.p AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS comp_avg_price, round(CAST(CAST(s.r AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS comp_avg_ratio
FROM l LEFT JOIN s ON l.make = s.make AND l.model = s.model AND l.year = s.year
