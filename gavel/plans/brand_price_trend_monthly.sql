-- Mean price per make and sale month, with the change from the previous month with sales.
WITH s AS (SELECT make, sellingprice, try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S') AS ts FROM auction_sales),
m AS (
  SELECT make, CAST(date_trunc('month', ts) AS DATE) AS sale_month, CAST(count(*) AS BIGINT) AS sales,
         round(CAST(CAST(avg(sellingprice) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_price
  FROM s WHERE make IS NOT NULL AND sellingprice IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), l AS (SELECT *, lag(avg_price) OVER (PARTITION BY make ORDER BY sale_month) AS prev_price FROM m)
SELECT make, sale_month, sales, avg_price, prev_price,
       round(CAST(CAST((avg_price - prev_price) / nullif(prev_price, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_change
FROM l
