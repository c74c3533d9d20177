WITH counts AS (
  SELECT 'listing_id' AS column_name, 0 AS pos, count(*) AS rows, count(*) FILTER (WHERE "listing_id" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'title' AS column_name, 1 AS pos, count(*) AS rows, count(*) FILTER (WHERE "title" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'model_family' AS column_name, 2 AS pos, count(*) AS rows, count(*) FILTER (WHERE "model_family" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'condition' AS column_name, 3 AS pos, count(*) AS rows, count(*) FILTER (WHERE "condition" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'price' AS column_name, 4 AS pos, count(*) AS rows, count(*) FILTER (WHERE "price" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'wasPrice' AS column_name, 5 AS pos, count(*) AS rows, count(*) FILTER (WHERE "wasPrice" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'price_discount_pct' AS column_name, 6 AS pos, count(*) AS rows, count(*) FILTER (WHERE "price_discount_pct" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'storage_gb_numeric' AS column_name, 7 AS pos, count(*) AS rows, count(*) FILTER (WHERE "storage_gb_numeric" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'available' AS column_name, 8 AS pos, count(*) AS rows, count(*) FILTER (WHERE "available" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'sold' AS column_name, 9 AS pos, count(*) AS rows, count(*) FILTER (WHERE "sold" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'us_state' AS column_name, 10 AS pos, count(*) AS rows, count(*) FILTER (WHERE "us_state" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'seller' AS column_name, 11 AS pos, count(*) AS rows, count(*) FILTER (WHERE "seller" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'shipping_cost' AS column_name, 12 AS pos, count(*) AS rows, count(*) FILTER (WHERE "shipping_cost" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'listing_url' AS column_name, 13 AS pos, count(*) AS rows, count(*) FILTER (WHERE "listing_url" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'scraped_at' AS column_name, 14 AS pos, count(*) AS rows, count(*) FILTER (WHERE "scraped_at" IS NULL) AS null_rows FROM listings
  UNION ALL SELECT 'export_file' AS column_name, 15 AS pos, count(*) AS rows, count(*) FILTER (WHERE "export_file" IS NULL) AS null_rows FROM listings
)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(null_rows AS BIGINT) AS null_rows,
  CASE WHEN rows = 0 THEN 0.0 ELSE
    (null_rows * 10000 // rows + CASE WHEN 2 * (null_rows * 10000 % rows) > rows THEN 1
                                      WHEN 2 * (null_rows * 10000 % rows) = rows AND (null_rows * 10000 // rows) % 2 = 1 THEN 1
                                      ELSE 0 END) / 100
  END AS null_pct
FROM counts
