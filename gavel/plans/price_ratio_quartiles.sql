-- Exact quartiles of sellingprice / mmr, linear interpolation.
SELECT CAST(count(*) AS BIGINT) AS rows,
       quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.75) AS q3
FROM (SELECT CAST(sellingprice AS DOUBLE) / mmr AS r FROM auction_sales
      WHERE sellingprice IS NOT NULL AND mmr IS NOT NULL AND mmr <> 0)
