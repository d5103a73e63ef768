-- Mean price-to-market ratio per colour against the overall mean ratio.
WITH r AS (SELECT color, CAST(sellingprice AS DOUBLE) / mmr AS ratio FROM auction_sales
           WHERE sellingprice IS NOT NULL AND mmr > 0),
o AS (SELECT avg(ratio) AS overall FROM r)
SELECT color, CAST(count(*) AS BIGINT) AS sales, round(CAST(CAST(avg(ratio) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS avg_ratio,
       round(CAST(CAST(avg(ratio) - any_value(overall) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS premium
FROM r, o GROUP BY color
