-- Every model and sale year: mean price per model year against the next newer qualifying year.
WITH s AS (
  SELECT model, year, sellingprice,
         CAST(year(try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S')) AS INTEGER) AS sale_year
  FROM auction_sales
), g AS (
  SELECT model, sale_year, year,
         round(CAST(CAST(avg(sellingprice) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_selling_price
  FROM s WHERE model IS NOT NULL AND sale_year IS NOT NULL AND year IS NOT NULL AND sellingprice IS NOT NULL
  GROUP BY model, sale_year, year HAVING count(*) > 50
), l AS (
  SELECT *, lag(year) OVER (PARTITION BY model, sale_year ORDER BY year DESC) AS compare_year,
         lag(avg_selling_price) OVER (PARTITION BY model, sale_year ORDER BY year DESC) AS compare_year_price
  FROM g
)
SELECT model, sale_year, CAST(year AS INTEGER) AS year, avg_selling_price, CAST(compare_year AS INTEGER) AS compare_year,
       compare_year_price,
       round(CAST(CAST((avg_selling_price - compare_year_price) / nullif(compare_year_price, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS percent_change
FROM l
