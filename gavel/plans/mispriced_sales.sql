-- The twenty largest deviations among sales whose ratio is outside the interquartile band.
WITH r AS (SELECT make, model, year, mmr, sellingprice, CAST(sellingprice AS DOUBLE) / mmr AS ratio
           FROM auction_sales WHERE sellingprice IS NOT NULL AND mmr IS NOT NULL AND mmr <> 0),
b AS (SELECT quantile_cont(ratio, 0.25) AS lo, quantile_cont(ratio, 0.75) AS hi FROM r)
SELECT make, model, year, mmr, sellingprice, sellingprice - mmr AS deviation
FROM r, b WHERE ratio < lo OR ratio > hi
ORDER BY abs(sellingprice - mmr) DESC, make ASC NULLS FIRST, model ASC NULLS FIRST, year ASC NULLS FIRST,
         mmr ASC NULLS FIRST, sellingprice ASC NULLS FIRST
LIMIT 20
