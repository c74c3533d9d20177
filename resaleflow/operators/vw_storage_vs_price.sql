SELECT model_family, storage_gb_numeric, CAST(n_rows AS BIGINT) AS listings, CASE WHEN pn > 0 THEN CASE WHEN pn > 0 THEN (ps // pn + CASE WHEN 2 * (ps % pn) > pn THEN 1 WHEN 2 * (ps % pn) = pn AND (ps // pn) % 2 = 1 THEN 1 ELSE 0 END) / 100 END WHEN n_rows = 0 THEN 0.0 END AS avg_price,
  CASE WHEN pn > 0 THEN (pps // pn + CASE WHEN 2 * (pps % pn) > pn THEN 1 WHEN 2 * (pps % pn) = pn AND (pps // pn) % 2 = 1 THEN 1 ELSE 0 END) / 10000 END AS avg_price_per_gb
FROM (SELECT model_family, storage_gb_numeric, count(*) AS n_rows, count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS pn, sum(CAST(round(CASE WHEN NOT isnan(price) THEN price END * 100) AS BIGINT)) AS ps, sum(sold) AS ss,
             sum(CAST(round(CASE WHEN NOT isnan(price) THEN price_per_gb END * 10000) AS BIGINT)) AS pps
      FROM cleaned_listings WHERE model_family IS NOT NULL AND storage_gb_numeric > 0
      GROUP BY model_family, storage_gb_numeric) g
