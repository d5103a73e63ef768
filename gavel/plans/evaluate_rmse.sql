-- RMSE of market value as an estimate of the selling price.
SELECT CAST(count(*) AS BIGINT) AS rows, sqrt(avg(power(CAST(sellingprice AS DOUBLE) - mmr, 2))) AS rmse
FROM auction_sales WHERE sellingprice IS NOT NULL AND mmr IS NOT NULL
