SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) AS rn FROM cleaned_listings
) t WHERE rn = 1
