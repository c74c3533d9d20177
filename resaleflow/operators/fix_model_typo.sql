SELECT listing_id, title,
  CASE WHEN model_family = 'iPhone 12Pro Max' THEN 'iPhone 12 Pro Max' ELSE model_family END AS model_family,
  condition, price, wasPrice, price_discount_pct, storage_gb_numeric, available, sold, us_state, seller,
  shipping_cost, listing_url, scraped_at, export_file
FROM listings
