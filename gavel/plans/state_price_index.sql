-- Mean price-to-market ratio per sale month and state against the whole month's.
WITH s AS (SELECT state, CAST(sellingprice AS DOUBLE) / mmr AS ratio, try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S') AS ts
           FROM auction_sales WHERE sellingprice IS NOT NULL AND mmr > 0),
m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS sale_month, state, ratio FROM s WHERE ts IS NOT NULL),
n AS (SELECT sale_month, avg(ratio) AS national_ratio FROM m GROUP BY 1)
SELECT m.sale_month, m.state, CAST(count(*) AS BIGINT) AS sales, avg(ratio) AS avg_ratio, any_value(national_ratio) AS national_ratio,
       avg(ratio) / nullif(any_value(national_ratio), 0) AS price_index
FROM m JOIN n USING (sale_month) GROUP BY 1, 2
