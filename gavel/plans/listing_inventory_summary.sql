-- Listed inventory per make and body style.
WITH l AS (SELECT DISTINCT * FROM lot_listings)
SELECT make, body, CAST(count(*) AS BIGINT) AS lots, round(CAST(CAST(avg(mmr) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_mmr,
       min(listed_at) AS first_listed, max(listed_at) AS last_listed
FROM l GROUP BY make, body
