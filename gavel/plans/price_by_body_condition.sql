-- The ten lowest-condition groups with the highest mean selling price.
WITH g AS (
  SELECT body AS raw_body, coalesce(CAST(condition AS DOUBLE), 0.0) AS condition_group,
         avg(sellingprice) AS ap
  FROM auction_sales WHERE sellingprice IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(raw_body, '[No_Name]') AS body, condition_group,
       round(CAST(CAST(ap AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_price
FROM g
ORDER BY condition_group ASC, avg_price DESC, body ASC
LIMIT 10
