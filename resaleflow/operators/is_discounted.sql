SELECT listing_id, scraped_at, wasPrice, COALESCE(wasPrice > 0 AND NOT isnan(wasPrice), false) AS is_discounted FROM listings
