-- Per column: rows, NULLs, blank texts and distinct non-NULL values.
SELECT 'year' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(year) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT year) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'make' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(make) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(make, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT make) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'model' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(model) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(model, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT model) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'trim' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(trim) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(trim, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT trim) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'body' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(body) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(body, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT body) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'transmission' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(transmission) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(transmission, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT transmission) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'vin' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(vin) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(vin, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT vin) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'state' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(state) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(state, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT state) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'condition' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(condition) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT condition) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'odometer' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(odometer) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT odometer) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'color' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(color) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(color, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT color) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'interior' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(interior) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(interior, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT interior) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'seller' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(seller) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(seller, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT seller) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'mmr' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(mmr) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT mmr) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'sellingprice' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(sellingprice) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT sellingprice) AS BIGINT) AS distinct_count FROM auction_sales
UNION ALL
SELECT 'saledate' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) - count(saledate) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(saledate, '^\s*$')) AS BIGINT) AS blank_count, CAST(count(DISTINCT saledate) AS BIGINT) AS distinct_count FROM auction_sales
