-- Each dealer's priced sales and the share of them in the Low (< 5000), Mid (5000 - 15000) and
-- High (> 15000) market-value segments, to 4 places.
SELECT seller, CAST(count(*) AS BIGINT) AS sales,
       round(CAST(CAST(count(*) FILTER (WHERE mmr < 5000) / count(*) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS low_share,
       round(CAST(CAST(count(*) FILTER (WHERE mmr >= 5000 AND mmr <= 15000) / count(*) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS mid_share,
       round(CAST(CAST(count(*) FILTER (WHERE mmr > 15000) / count(*) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS high_share
FROM auction_sales
WHERE mmr > 0 AND sellingprice > 0
GROUP BY seller
