SELECT panel, label, CAST(n_rows AS BIGINT) AS listings, CASE WHEN pn > 0 THEN CASE WHEN pn > 0 THEN (ps // pn + CASE WHEN 2 * (ps % pn) > pn THEN 1 WHEN 2 * (ps % pn) = pn AND (ps // pn) % 2 = 1 THEN 1 ELSE 0 END) / 100 END WHEN n_rows = 0 THEN 0.0 END AS avg_price, CAST(COALESCE(ss, 0) AS BIGINT) AS sum_sold FROM (
  SELECT 'total' AS panel, CAST(NULL AS VARCHAR) AS label, count(*) AS n_rows, count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS pn, sum(CAST(round(CASE WHEN NOT isnan(price) THEN price END * 100) AS BIGINT)) AS ps, sum(sold) AS ss FROM cleaned_listings
  UNION ALL SELECT 'model', model_family, count(*) AS n_rows, count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS pn, sum(CAST(round(CASE WHEN NOT isnan(price) THEN price END * 100) AS BIGINT)) AS ps, sum(sold) AS ss FROM cleaned_listings WHERE model_family IS NOT NULL GROUP BY model_family
  UNION ALL SELECT 'condition', condition_group, count(*) AS n_rows, count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS pn, sum(CAST(round(CASE WHEN NOT isnan(price) THEN price END * 100) AS BIGINT)) AS ps, sum(sold) AS ss FROM cleaned_listings GROUP BY condition_group
  UNION ALL SELECT 'state', us_state, count(*) AS n_rows, count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS pn, sum(CAST(round(CASE WHEN NOT isnan(price) THEN price END * 100) AS BIGINT)) AS ps, sum(sold) AS ss FROM cleaned_listings GROUP BY us_state
) p
