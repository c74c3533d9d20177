SELECT condition_group, listings, CASE WHEN everything > 0 THEN (listings * 10000 // everything + CASE WHEN 2 * (listings * 10000 % everything) > everything THEN 1 WHEN 2 * (listings * 10000 % everything) = everything AND (listings * 10000 // everything) % 2 = 1 THEN 1 ELSE 0 END) / 100 END AS pct_of_total
FROM (SELECT condition_group, count(*) AS listings, sum(count(*)) OVER () AS everything FROM cleaned_listings GROUP BY condition_group) g
