WITH req AS (
  SELECT request_id,
         CASE WHEN model IS NULL OR model = 'All' THEN NULL ELSE model END AS mk,
         CASE WHEN state IS NULL OR state = 'All' THEN NULL ELSE state END AS sk
  FROM slice_requests
), hits AS (
  SELECT r.request_id, c.* FROM req r
  JOIN cleaned_listings c ON (r.mk IS NULL OR c.model_family = r.mk) AND (r.sk IS NULL OR c.us_state = r.sk)
)
SELECT request_id, panel, label, CAST(n_rows AS BIGINT) AS listings, CASE WHEN pn > 0 THEN CASE WHEN pn > 0 THEN (ps // pn + CASE WHEN 2 * (ps % pn) > pn THEN 1 WHEN 2 * (ps % pn) = pn AND (ps // pn) % 2 = 1 THEN 1 ELSE 0 END) / 100 END WHEN n_rows = 0 THEN 0.0 END AS avg_price, CAST(COALESCE(ss, 0) AS BIGINT) AS sum_sold FROM (
  SELECT request_id, 'total' AS panel, CAST(NULL AS VARCHAR) AS label, n_rows, pn, ps, ss FROM (SELECT r.request_id, count(h.listing_id) AS n_rows, count(*) FILTER (WHERE h.price IS NOT NULL AND NOT isnan(h.price)) AS pn, sum(CAST(round(CASE WHEN NOT isnan(h.price) THEN h.price END * 100) AS BIGINT)) AS ps, sum(h.sold) AS ss FROM req r LEFT JOIN hits h ON h.request_id = r.request_id GROUP BY r.request_id) t
  UNION ALL SELECT request_id, 'model', model_family, count(*) AS n_rows, count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS pn, sum(CAST(round(CASE WHEN NOT isnan(price) THEN price END * 100) AS BIGINT)) AS ps, sum(sold) AS ss FROM hits WHERE model_family IS NOT NULL GROUP BY request_id, model_family
  UNION ALL SELECT request_id, 'condition', condition_group, count(*) AS n_rows, count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS pn, sum(CAST(round(CASE WHEN NOT isnan(price) THEN price END * 100) AS BIGINT)) AS ps, sum(sold) AS ss FROM hits GROUP BY request_id, condition_group
  UNION ALL SELECT request_id, 'state', us_state, count(*) AS n_rows, count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS pn, sum(CAST(round(CASE WHEN NOT isnan(price) THEN price END * 100) AS BIGINT)) AS ps, sum(sold) AS ss FROM hits GROUP BY request_id, us_state
) p
