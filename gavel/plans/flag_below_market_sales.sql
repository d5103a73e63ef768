-- Every sale sold more than 5000 below market value.
SELECT make, model, year, seller, vin, saledate, mmr, sellingprice, mmr - sellingprice AS diff_price
FROM auction_sales WHERE mmr - sellingprice > 5000
