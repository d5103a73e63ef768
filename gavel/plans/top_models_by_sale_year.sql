-- The ten most-sold models in each sale year.
WITH s AS (SELECT model, CAST(year(try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S')) AS INTEGER) AS sale_year FROM auction_sales),
g AS (SELECT sale_year, model, count(*) AS sales FROM s WHERE model IS NOT NULL AND sale_year IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sale_year ORDER BY sales DESC, model ASC) AS rn FROM g)
SELECT sale_year, model, CAST(sales AS BIGINT) AS sales, CAST(rn AS INTEGER) AS rn FROM r WHERE rn <= 10
