WITH raw AS (
  SELECT
    count(*) AS rows_total,
    count(*) FILTER (WHERE model_family = 'iPhone 12Pro Max') AS typo_fixed,
    count(*) FILTER (WHERE storage_gb_numeric IS NULL) AS storage_filled,
    count(*) FILTER (WHERE wasPrice IS NULL OR isnan(wasPrice)) AS was_price_filled,
    count(*) FILTER (WHERE price_discount_pct IS NULL OR isnan(price_discount_pct)) AS discount_pct_filled,
    count(*) FILTER (WHERE available IS NULL) AS available_filled,
    count(*) FILTER (WHERE sold IS NULL) AS sold_filled,
    count(*) FILTER (WHERE us_state IS NULL) AS state_filled,
    count(*) FILTER (WHERE condition IS NULL OR condition NOT IN ('New', 'Open Box', 'Excellent - Refurbished',
      'Very Good - Refurbished', 'Good - Refurbished', 'Used')) AS condition_catch_all
  FROM listings
), derived AS (
  SELECT count(*) FILTER (WHERE price_per_gb IS NULL) AS price_per_gb_null,
         count(*) FILTER (WHERE is_discounted) AS discounted
  FROM cleaned_listings
)
SELECT rule, CAST(rows_affected AS BIGINT) AS rows_affected, CAST(rows_total AS BIGINT) AS rows_total FROM (
  SELECT 'typo_fixed' AS rule, typo_fixed AS rows_affected, rows_total FROM raw
  UNION ALL SELECT 'storage_filled', storage_filled, rows_total FROM raw
  UNION ALL SELECT 'was_price_filled', was_price_filled, rows_total FROM raw
  UNION ALL SELECT 'discount_pct_filled', discount_pct_filled, rows_total FROM raw
  UNION ALL SELECT 'available_filled', available_filled, rows_total FROM raw
  UNION ALL SELECT 'sold_filled', sold_filled, rows_total FROM raw
  UNION ALL SELECT 'state_filled', state_filled, rows_total FROM raw
  UNION ALL SELECT 'condition_catch_all', condition_catch_all, rows_total FROM raw
  UNION ALL SELECT 'price_per_gb_null', price_per_gb_null, rows_total FROM derived, raw
  UNION ALL SELECT 'discounted', discounted, rows_total FROM derived, raw
) t
