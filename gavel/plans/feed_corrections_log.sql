-- Sales re-sent with different figures: first and last version per (vin, saledate).
WITH c AS (
  SELECT feed_file, line_no, received_at, line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS clean
  FROM sale_feed_lines
), s AS (
  SELECT *,
         regexp_full_match(clean, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS well_formed,
         list_transform(regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^",]*)', 1),
                        lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM c
), k AS (
  SELECT *,
    well_formed AND len(f) = 16 AS sixteen,
    (f[1] IS NULL OR (regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS INTEGER) IS NOT NULL))
    AND (f[10] IS NULL OR (regexp_full_match(f[10], '-?[0-9]+') AND try_cast(f[10] AS INTEGER) IS NOT NULL))
    AND (f[14] IS NULL OR (regexp_full_match(f[14], '-?[0-9]+') AND try_cast(f[14] AS INTEGER) IS NOT NULL))
    AND (f[15] IS NULL OR (regexp_full_match(f[15], '-?[0-9]+') AND try_cast(f[15] AS INTEGER) IS NOT NULL))
    AND (f[9] IS NULL OR regexp_full_match(f[9], '-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')) AS numbers_ok
  FROM s
), p AS (
  SELECT *,
    CASE WHEN clean = '' THEN 'blank'
         WHEN lower(clean) = 'year,make,model,trim,body,transmission,vin,state,condition,odometer,color,interior,seller,mmr,sellingprice,saledate' THEN 'header'
         WHEN sixteen AND numbers_ok THEN 'valid' ELSE 'rejected' END AS kind
  FROM k
), v AS (
  SELECT feed_file, line_no, received_at,
    CAST(f[1] AS INTEGER) AS year, f[2] AS make, f[3] AS model, f[4] AS trim, f[5] AS body,
    f[6] AS transmission, f[7] AS vin, f[8] AS state, CAST(f[9] AS DOUBLE) AS condition,
    CAST(f[10] AS INTEGER) AS odometer, f[11] AS color, f[12] AS interior, f[13] AS seller,
    CAST(f[14] AS INTEGER) AS mmr, CAST(f[15] AS INTEGER) AS sellingprice, f[16] AS saledate
  FROM p WHERE kind = 'valid'
), o AS (
  SELECT *, row_number() OVER (PARTITION BY vin, saledate ORDER BY received_at, feed_file, line_no) AS a,
            row_number() OVER (PARTITION BY vin, saledate ORDER BY received_at DESC, feed_file DESC, line_no DESC) AS b
  FROM v WHERE vin IS NOT NULL AND saledate IS NOT NULL
), n AS (
  SELECT vin, saledate, count(DISTINCT (year, make, model, trim, body, transmission, vin, state, condition, odometer, color, interior, seller, mmr, sellingprice, saledate)) AS versions
  FROM o GROUP BY vin, saledate
)
SELECT n.vin, n.saledate, CAST(n.versions AS BIGINT) AS versions,
       x.sellingprice AS first_price, y.sellingprice AS last_price, x.mmr AS first_mmr, y.mmr AS last_mmr,
       x.received_at AS first_received, y.received_at AS last_received
FROM n JOIN o x ON x.vin = n.vin AND x.saledate = n.saledate AND x.a = 1
       JOIN o y ON y.vin = n.vin AND y.saledate = n.saledate AND y.b = 1
WHERE n.versions >= 2
