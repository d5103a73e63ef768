-- Sorento sold in 2015: mean price per model year against the next newer qualifying year.
WITH s AS (
  SELECT year, sellingprice,
         year(try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S')) AS sale_year
  FROM auction_sales WHERE model = 'Sorento'
), g AS (
  SELECT year, round(CAST(CAST(avg(sellingprice) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_selling_price
  FROM s WHERE sale_year = 2015 AND year IS NOT NULL AND sellingprice IS NOT NULL
  GROUP BY year HAVING count(*) > 50
), l AS (
  SELECT year, avg_selling_price,
         lag(year) OVER (ORDER BY year DESC) AS compare_year,
         lag(avg_selling_price) OVER (ORDER BY year DESC) AS compare_year_price
  FROM g
)
SELECT CAST(year AS INTEGER) AS year, avg_selling_price, CAST(compare_year AS INTEGER) AS compare_year,
       compare_year_price,
       round(CAST(CAST((avg_selling_price - compare_year_price) / nullif(compare_year_price, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS percent_change
FROM l ORDER BY year DESC
