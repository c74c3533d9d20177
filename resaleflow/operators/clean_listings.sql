-- Cleaned listings: typo fixed, defaults filled, condition group, price per GB (half-up, 4 places), discount flag.
SELECT
  listing_id,
  title,
  CASE WHEN model_family = 'iPhone 12Pro Max' THEN 'iPhone 12 Pro Max' ELSE model_family END AS model_family,
  condition,
  price,
  CASE WHEN wasPrice IS NULL OR isnan(wasPrice) THEN 0.0 ELSE wasPrice END AS wasPrice,
  CASE WHEN price_discount_pct IS NULL OR isnan(price_discount_pct) THEN 0.0 ELSE price_discount_pct END AS price_discount_pct,
  COALESCE(storage_gb_numeric, 0) AS storage_gb_numeric,
  COALESCE(available, 0) AS available,
  COALESCE(sold, 0) AS sold,
  COALESCE(us_state, 'Unknown') AS us_state,
  seller,
  shipping_cost,
  listing_url,
  scraped_at,
  export_file,
  CASE
    WHEN condition IN ('New', 'Open Box') THEN 'New / Open Box'
    WHEN condition IN ('Excellent - Refurbished', 'Very Good - Refurbished', 'Good - Refurbished') THEN 'Refurbished'
    WHEN condition = 'Used' THEN 'Used'
    ELSE 'For Parts'
  END AS condition_group,
  CASE WHEN COALESCE(storage_gb_numeric, 0) > 0 THEN
    CASE WHEN isnan(price) THEN price
         ELSE ((CAST(round(price * 100) AS BIGINT) * 200 + storage_gb_numeric) // (2 * storage_gb_numeric)) / 10000
    END
  END AS price_per_gb,
  (CASE WHEN wasPrice IS NULL OR isnan(wasPrice) THEN 0.0 ELSE wasPrice END) > 0 AS is_discounted
FROM listings
