-- Every sale as it was before the export.
SELECT * FROM auction_sales
