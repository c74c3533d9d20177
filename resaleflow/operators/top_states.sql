SELECT us_state, listings, CAST(row_number() OVER (ORDER BY listings DESC, us_state) AS INTEGER) AS rank
FROM (SELECT us_state, count(*) AS listings FROM cleaned_listings GROUP BY us_state) s
ORDER BY listings DESC, us_state LIMIT 4
