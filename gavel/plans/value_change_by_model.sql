-- Mean percentage change in market value between consecutive qualifying sale years per (year, model).
WITH s AS (
  SELECT year, model, mmr, sellingprice,
         year(try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S')) AS sale_year
  FROM auction_sales
), g AS (
  SELECT year, sale_year, model, count(*) AS n,
         round(CAST(CAST(avg(mmr) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_price
  FROM s WHERE mmr IS NOT NULL AND sellingprice IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND sale_year IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(*) > 50
), c AS (
  SELECT year, model, n,
         round(CAST(CAST((avg_price - lead(avg_price) OVER w) / nullif(lead(avg_price) OVER w, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS change
  FROM g WINDOW w AS (PARTITION BY year, model ORDER BY sale_year)
)
SELECT CAST(year AS INTEGER) AS year, model, CAST(sum(n) AS BIGINT) AS total_sale,
       round(CAST(CAST(avg(change) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS ratio
FROM c WHERE change IS NOT NULL
GROUP BY year, model
ORDER BY ratio DESC, year, model
