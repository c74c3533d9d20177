SELECT us_state, count(*) AS listings FROM cleaned_listings GROUP BY us_state
