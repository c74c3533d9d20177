WITH scrapes AS (
  SELECT DISTINCT listing_id, scraped_at, model_family, sold FROM cleaned_listings
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at) AS place FROM scrapes
), firsts AS (
  SELECT listing_id, scraped_at AS first_seen, model_family, sold FROM placed WHERE place = 1
), spans AS (
  SELECT f.listing_id, f.model_family, f.first_seen, min(s.scraped_at) FILTER (WHERE s.sold > f.sold) AS sold_at, max(s.scraped_at) AS last_seen
  FROM firsts f JOIN scrapes s ON s.listing_id = f.listing_id GROUP BY ALL
), durations AS (
  SELECT model_family, sold_at IS NOT NULL AS sold, CAST(ceil((epoch_us(coalesce(sold_at, last_seen)) - epoch_us(first_seen)) / 86400000000) AS INTEGER) AS days
  FROM spans WHERE model_family IS NOT NULL
), steps AS (
  SELECT d.model_family, d.days, count(*) FILTER (WHERE d.sold) AS sales,
         (SELECT count(*) FROM durations r WHERE r.model_family = d.model_family AND r.days >= d.days) AS at_risk
  FROM durations d GROUP BY ALL HAVING count(*) FILTER (WHERE d.sold) > 0
)
SELECT a.model_family, a.days, a.sales, a.at_risk, (SELECT product(1 - b.sales / b.at_risk) FROM steps b WHERE b.model_family = a.model_family AND b.days <= a.days) AS unsold_share
FROM steps a
