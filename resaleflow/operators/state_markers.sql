SELECT us_state, listings, sqrt(listings) * 3 AS marker_size, us_state || ': ' || CAST(listings AS VARCHAR) || ' listings' AS label
FROM (SELECT us_state, count(*) AS listings FROM cleaned_listings GROUP BY us_state) s
