-- Dealer pricing rating per market-value segment; the first twenty groups by seller.
WITH g AS (
  SELECT seller, CASE WHEN mmr < 5000 THEN 'Low' WHEN mmr <= 15000 THEN 'Mid' ELSE 'High' END AS value_segment,
         count(*) AS n, avg(sellingprice) AS sp, avg(mmr) AS m
  FROM auction_sales WHERE mmr > 0 AND sellingprice > 0
  GROUP BY 1, 2 HAVING count(*) > 50
), r AS (
  SELECT seller, value_segment, CAST(n AS BIGINT) AS total_sales,
         round(CAST(CAST(sp AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_selling_price,
         round(CAST(CAST(m AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_market_value,
         round(CAST(CAST(sp / m AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS price_ratio
  FROM g
)
SELECT *, CASE WHEN price_ratio < 0.75 THEN 'Very cheap' WHEN price_ratio < 0.95 THEN 'Cheap'
               WHEN price_ratio < 1.05 THEN 'Normal' WHEN price_ratio <= 1.25 THEN 'Expensive'
               ELSE 'Very expensive' END AS seller_review
FROM r

ORDER BY seller, value_segment
LIMIT 20
