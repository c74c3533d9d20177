SELECT listing_id, title, model_family, condition, price,
  CASE WHEN wasPrice IS NULL OR isnan(wasPrice) THEN 0.0 ELSE wasPrice END AS wasPrice,
  CASE WHEN price_discount_pct IS NULL OR isnan(price_discount_pct) THEN 0.0 ELSE price_discount_pct END AS price_discount_pct,
  COALESCE(storage_gb_numeric, 0) AS storage_gb_numeric,
  COALESCE(available, 0) AS available,
  COALESCE(sold, 0) AS sold,
  COALESCE(us_state, 'Unknown') AS us_state,
  seller, shipping_cost, listing_url, scraped_at, export_file
FROM listings
