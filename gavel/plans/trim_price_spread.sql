-- Per make, model and model year with two or more trims of at least 5 priced sales: lowest and
-- highest mean trim price, spread, and the dearest trim (ties: first by name).
WITH t AS (
  SELECT make, model, year, trim, count(*) AS n, avg(sellingprice) AS p
  FROM auction_sales
  WHERE sellingprice IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND trim IS NOT NULL
  GROUP BY make, model, year, trim
  HAVING count(*) >= 5
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY make, model, year ORDER BY p DESC, trim) AS rk
  FROM t
)
SELECT make, model, year, CAST(count(*) AS BIGINT) AS trims,
       round(CAST(CAST(min(p) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS low_trim_price,
       round(CAST(CAST(max(p) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS high_trim_price,
       round(CAST(CAST(max(p) - min(p) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS spread,
       max(CASE WHEN rk = 1 THEN trim END) AS dearest_trim
FROM r
GROUP BY make, model, year
HAVING count(*) >= 2
