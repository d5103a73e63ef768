-- Every sale of a vehicle sold more than once, in time order, with the price change.
WITH d AS (SELECT DISTINCT * FROM auction_sales),
s AS (SELECT *, try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S') AS sale_ts FROM d WHERE length(vin) = 17),
k AS (SELECT *, count(*) OVER (PARTITION BY vin) AS n FROM s WHERE sale_ts IS NOT NULL),
o AS (
  SELECT *, row_number() OVER w AS sale_no, lag(sellingprice) OVER w AS prev_price
  FROM k WHERE n >= 2
  WINDOW w AS (PARTITION BY vin ORDER BY sale_ts, seller, sellingprice ASC NULLS FIRST,
               year ASC NULLS FIRST, make ASC NULLS FIRST, model ASC NULLS FIRST, trim ASC NULLS FIRST,
               body ASC NULLS FIRST, transmission ASC NULLS FIRST, state ASC NULLS FIRST,
               condition ASC NULLS FIRST, odometer ASC NULLS FIRST, color ASC NULLS FIRST,
               interior ASC NULLS FIRST, mmr ASC NULLS FIRST, saledate ASC NULLS FIRST)
)
SELECT vin, sale_ts, CAST(sale_no AS INTEGER) AS sale_no, seller, odometer, sellingprice, prev_price,
       sellingprice - prev_price AS price_change
FROM o
