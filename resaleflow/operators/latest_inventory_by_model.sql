SELECT model_family, count(*) AS listings,
  CAST(sum(available) AS BIGINT) AS units_available, CAST(sum(sold) AS BIGINT) AS units_sold
FROM (
  SELECT model_family, available, sold,
         row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) AS rn
  FROM cleaned_listings
) t
WHERE rn = 1 AND model_family IS NOT NULL
GROUP BY model_family
