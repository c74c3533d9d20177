WITH scrapes AS (
  SELECT DISTINCT ON (listing_id, scraped_at) * FROM cleaned_listings
), known AS (
  SELECT r.request_id, r.model, r.state, s.*, row_number() OVER (PARTITION BY r.request_id, s.listing_id ORDER BY s.scraped_at DESC) AS age
  FROM slice_requests r JOIN scrapes s ON s.scraped_at <= r.requested_at
), hits AS (
  SELECT request_id, model_family, condition_group, us_state, sold, CASE WHEN NOT isnan(price) THEN CAST(round(price * 100) AS BIGINT) END AS cents
  FROM known
  WHERE age = 1 AND (model IS NULL OR model = 'All' OR model_family = model) AND (state IS NULL OR state = 'All' OR us_state = state)
), rows_of_panels AS (
  SELECT request_id, 'total' AS panel, CAST(NULL AS VARCHAR) AS label, cents, sold, 1 AS n FROM hits
  UNION ALL SELECT request_id, 'total', NULL, NULL, NULL, 0 FROM slice_requests
  UNION ALL SELECT request_id, 'model', model_family, cents, sold, 1 FROM hits WHERE model_family IS NOT NULL
  UNION ALL SELECT request_id, 'condition', condition_group, cents, sold, 1 FROM hits
  UNION ALL SELECT request_id, 'state', us_state, cents, sold, 1 FROM hits
), figures AS (
  SELECT request_id, panel, label, sum(n) AS listings, count(cents) AS prices, sum(cents) AS cents, coalesce(sum(sold), 0) AS sold
  FROM rows_of_panels GROUP BY ALL
)
SELECT request_id, panel, label, CAST(listings AS BIGINT) AS listings,
       CASE WHEN prices > 0 THEN (cents // prices + CASE WHEN 2 * (cents % prices) > prices THEN 1 WHEN 2 * (cents % prices) = prices THEN (cents // prices) % 2 ELSE 0 END) / 100
            WHEN listings = 0 THEN 0.0 END AS avg_price,
       CAST(sold AS BIGINT) AS sum_sold
FROM figures
