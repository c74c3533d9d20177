WITH spans AS (
  SELECT listing_id, arg_max(title, scraped_at) AS title, lower(trim(arg_max(seller, scraped_at), ' ')) AS owner,
         arg_max(coalesce(model_family, ''), scraped_at) AS model, arg_max(storage_gb_numeric, scraped_at) AS storage,
         min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
  FROM cleaned_listings GROUP BY listing_id
), last_rows AS (
  SELECT s.*, l.seller IS NULL AS unsold_by FROM spans s
  JOIN (SELECT DISTINCT listing_id, scraped_at, seller FROM cleaned_listings) l ON l.listing_id = s.listing_id AND l.scraped_at = s.last_seen
), phones AS (
  SELECT *, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
  FROM last_rows WHERE NOT unsold_by AND model <> '' AND storage > 0
), pairs AS (
  SELECT b.listing_id, a.listing_id AS relisted_from, a.last_seen, len(list_intersect(a.words, b.words)) AS both_have, len(a.words) + len(b.words) AS words
  FROM phones b JOIN phones a ON a.owner = b.owner AND a.model = b.model AND a.storage = b.storage AND a.last_seen < b.first_seen
)
SELECT listing_id, relisted_from, both_have / (words - both_have) AS title_overlap FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY last_seen DESC, relisted_from DESC) AS place
  FROM pairs WHERE both_have > 0 AND 10 * both_have >= 8 * (words - both_have)
) WHERE place = 1
