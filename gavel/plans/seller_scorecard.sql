-- One summary row per dealer.
WITH s AS (
  SELECT seller, state, mmr, sellingprice, try_strptime(regexp_extract(saledate, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})', 1), '%b %d %Y %H:%M:%S') AS ts,
         sellingprice IS NOT NULL AND mmr > 0 AS priced
  FROM auction_sales
)
SELECT seller, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE priced) AS BIGINT) AS priced_sales,
       round(CAST(CAST(avg(CASE WHEN priced THEN CAST(sellingprice AS DOUBLE) / mmr END) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS avg_ratio,
       round(CAST(CAST(CAST(count(*) FILTER (WHERE priced AND mmr - sellingprice > 5000) AS DOUBLE) / nullif(count(*) FILTER (WHERE priced), 0) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS below_market_share,
       CAST(count(DISTINCT state) AS BIGINT) AS states,
       min(ts) AS first_sale, max(ts) AS last_sale
FROM s GROUP BY seller
