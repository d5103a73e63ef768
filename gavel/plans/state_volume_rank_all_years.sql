-- Three busiest sale states for every model year.
WITH g AS (SELECT year, state, count(*) AS total_sales FROM auction_sales GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_sales DESC, state ASC NULLS FIRST) AS rn FROM g)
SELECT CAST(year AS INTEGER) AS year, state, CAST(total_sales AS BIGINT) AS total_sales, CAST(rn AS INTEGER) AS rn
FROM r WHERE rn <= 3
