-- Mean selling price and market value by odometer band and body style.
SELECT CASE WHEN odometer < 30000 THEN 'under 30k' WHEN odometer < 60000 THEN '30k-60k'
            WHEN odometer < 100000 THEN '60k-100k' WHEN odometer < 150000 THEN '100k-150k'
            ELSE '150k+' END AS band,
       body, CAST(count(*) AS BIGINT) AS sales,
       round(CAST(CAST(avg(sellingprice) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_price, round(CAST(CAST(avg(mmr) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_mmr
FROM auction_sales WHERE odometer IS NOT NULL AND sellingprice IS NOT NULL
GROUP BY 1, 2
