-- The twenty best (seller, body) margins on sales inside the interquartile ratio band.
WITH r AS (SELECT seller, body, mmr, sellingprice, CAST(sellingprice AS DOUBLE) / mmr AS ratio
           FROM auction_sales WHERE sellingprice IS NOT NULL AND mmr IS NOT NULL AND mmr <> 0),
b AS (SELECT quantile_cont(ratio, 0.25) AS lo, quantile_cont(ratio, 0.75) AS hi FROM r),
g AS (
  SELECT seller, body, CAST(count(*) AS BIGINT) AS total_sales,
         round(CAST(CAST(avg(sellingprice - mmr) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS profit_avg,
         CAST(sum(sellingprice - mmr) AS BIGINT) AS total_profit
  FROM r, b
  WHERE body IS NOT NULL AND ratio BETWEEN lo AND hi
  GROUP BY seller, body
  HAVING count(*) > 50
)
SELECT * FROM g ORDER BY profit_avg DESC, seller ASC, body ASC LIMIT 20
