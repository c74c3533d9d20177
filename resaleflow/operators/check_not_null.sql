SELECT 'not_null:price' AS check_name, 'raw' AS target, CAST(n AS VARCHAR) AS observed, '0' AS expected, n = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE price IS NULL) AS n FROM listings) r
UNION ALL
SELECT 'not_null:condition_group', 'cleaned', CAST(n AS VARCHAR), '0', n = 0
FROM (SELECT count(*) FILTER (WHERE condition_group IS NULL) AS n FROM cleaned_listings) c
