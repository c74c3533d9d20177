SELECT 'forbidden:model_family' AS check_name, 'raw' AS target, CAST(n AS VARCHAR) AS observed, '0' AS expected, n = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE model_family = 'iPhone 12Pro Max') AS n FROM listings) r
UNION ALL
SELECT 'forbidden:model_family', 'cleaned', CAST(n AS VARCHAR), '0', n = 0
FROM (SELECT count(*) FILTER (WHERE model_family = 'iPhone 12Pro Max') AS n FROM cleaned_listings) c
