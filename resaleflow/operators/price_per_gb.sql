SELECT l.listing_id, l.scraped_at, l.price, l.storage_gb_numeric,
  CASE WHEN COALESCE(l.storage_gb_numeric, 0) > 0 THEN
    CASE WHEN isnan(l.price) THEN l.price
         ELSE ((CAST(round(l.price * 100) AS BIGINT) * 200 + l.storage_gb_numeric) // (2 * l.storage_gb_numeric)) / 10000
    END
  END AS price_per_gb
FROM listings l
