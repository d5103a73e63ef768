-- Mean price and price-to-market ratio by make and vehicle age at sale.
WITH s AS (SELECT make, year, sellingprice, mmr, year(try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S')) AS sale_year FROM auction_sales)
SELECT make, CAST(sale_year - year AS INTEGER) AS age, CAST(count(*) AS BIGINT) AS sales,
       round(CAST(CAST(avg(sellingprice) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_price,
       round(CAST(CAST(avg(CAST(sellingprice AS DOUBLE) / mmr) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS avg_ratio
FROM s WHERE make IS NOT NULL AND sale_year IS NOT NULL AND sellingprice IS NOT NULL AND mmr > 0
GROUP BY make, sale_year - year
