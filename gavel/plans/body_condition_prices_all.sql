-- Mean selling price per raw body and condition grade (NULL condition as 0).
SELECT coalesce(raw_body, '[No_Name]') AS body, condition_group, CAST(count(*) AS BIGINT) AS sales,
       round(CAST(CAST(avg(sellingprice) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_price
FROM (SELECT body AS raw_body, coalesce(CAST(condition AS DOUBLE), 0.0) AS condition_group, sellingprice
      FROM auction_sales WHERE sellingprice IS NOT NULL)
GROUP BY raw_body, condition_group
