-- Top three makes per model year and body among automatic SUV/Sedan/Van bodies after 2010.
WITH g AS (
  SELECT year, body, coalesce(make, 'NO_NAME') AS brand, count(*) AS total_sales
  FROM auction_sales
  WHERE transmission = 'automatic' AND year > 2010
    AND (starts_with(body, 'SUV') OR starts_with(body, 'Sedan') OR starts_with(body, 'Van'))
  GROUP BY 1, 2, 3
), r AS (SELECT *, row_number() OVER (PARTITION BY year, body ORDER BY total_sales DESC, brand ASC) AS rn FROM g)
SELECT CAST(year AS INTEGER) AS year, body, brand, CAST(total_sales AS BIGINT) AS total_sales, CAST(rn AS INTEGER) AS rn
FROM r WHERE rn <= 3
