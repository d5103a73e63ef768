-- Sales count and mean price by weekday (1 = Monday) and hour of the auction time.
WITH s AS (SELECT sellingprice, try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S') AS ts FROM auction_sales)
SELECT CAST(isodow(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS sales, round(CAST(CAST(avg(sellingprice) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_price
FROM s WHERE ts IS NOT NULL GROUP BY 1, 2
