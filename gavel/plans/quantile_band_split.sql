-- Every row with a price ratio, tagged inside the interquartile band or not.
WITH r AS (SELECT make, model, year, seller, mmr, sellingprice, CAST(sellingprice AS DOUBLE) / mmr AS ratio
           FROM auction_sales WHERE sellingprice IS NOT NULL AND mmr IS NOT NULL AND mmr <> 0),
b AS (SELECT quantile_cont(ratio, 0.25) AS lo, quantile_cont(ratio, 0.75) AS hi FROM r)
SELECT make, model, year, seller, mmr, sellingprice, ratio, ratio BETWEEN lo AND hi AS inside
FROM r, b
