-- Five dearest makes for every model year, with their rank.
WITH g AS (
  SELECT coalesce(make, 'NO_NAME') AS brand, year,
         avg(coalesce(mmr, 0)) AS am, avg(coalesce(sellingprice, 0)) AS ap
  FROM auction_sales GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY ap DESC, brand ASC) AS rn FROM g
)
SELECT brand, CAST(year AS INTEGER) AS year,
       round(CAST(CAST(am AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_market_price,
       round(CAST(CAST(ap AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_actual_price,
       CAST(rn AS INTEGER) AS rn
FROM r WHERE rn <= 5
