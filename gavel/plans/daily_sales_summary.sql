-- Per sale day: count, total and mean price, mean ratio to market value.
WITH s AS (SELECT sellingprice, mmr, try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S') AS ts FROM auction_sales)
SELECT CAST(ts AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(sellingprice) AS BIGINT) AS total_price,
       round(CAST(CAST(avg(sellingprice) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_price,
       round(CAST(CAST(avg(CAST(sellingprice AS DOUBLE) / nullif(mmr, 0)) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS avg_ratio
FROM s WHERE ts IS NOT NULL GROUP BY 1
