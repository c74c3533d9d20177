SELECT 'row_count' AS check_name, 'cleaned' AS target, CAST(c.n AS VARCHAR) AS observed, CAST(r.n AS VARCHAR) AS expected, c.n = r.n AS passed
FROM (SELECT count(*) AS n FROM cleaned_listings) c, (SELECT count(*) AS n FROM listings) r
