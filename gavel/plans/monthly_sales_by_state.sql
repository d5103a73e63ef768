-- Monthly sales volume and price totals per sale state.
WITH s AS (SELECT state, sellingprice, try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S') AS ts FROM auction_sales)
SELECT CAST(date_trunc('month', ts) AS DATE) AS sale_month, state,
       CAST(count(*) AS BIGINT) AS sales, CAST(count(sellingprice) AS BIGINT) AS priced_sales,
       CAST(sum(sellingprice) AS BIGINT) AS total_price,
       round(CAST(CAST(sum(sellingprice) / nullif(count(sellingprice), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_price
FROM s WHERE ts IS NOT NULL GROUP BY 1, 2
