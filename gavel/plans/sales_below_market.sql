-- The ten sales furthest below market value, shortfall strictly above 5000.
SELECT make AS brand, model, year, mmr AS market_price, sellingprice AS actual_price,
       mmr - sellingprice AS diff_price
FROM auction_sales
WHERE mmr - sellingprice > 5000
ORDER BY diff_price DESC, brand ASC NULLS FIRST, model ASC NULLS FIRST, year ASC NULLS FIRST,
         market_price ASC NULLS FIRST, actual_price ASC NULLS FIRST
LIMIT 10
