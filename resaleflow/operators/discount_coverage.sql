SELECT total, without_was_price, CASE WHEN total > 0 THEN (without_was_price * 10000 // total + CASE WHEN 2 * (without_was_price * 10000 % total) > total THEN 1 WHEN 2 * (without_was_price * 10000 % total) = total AND (without_was_price * 10000 // total) % 2 = 1 THEN 1 ELSE 0 END) / 100 END AS pct_without
FROM (SELECT count(*) AS total, count(*) FILTER (WHERE NOT is_discounted) AS without_was_price FROM cleaned_listings) g
