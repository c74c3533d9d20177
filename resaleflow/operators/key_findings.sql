WITH t AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE NOT is_discounted) AS without_was_price,
         min(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS min_price, max(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS max_price
  FROM cleaned_listings
)
SELECT
  (SELECT model_family FROM cleaned_listings WHERE model_family IS NOT NULL GROUP BY model_family ORDER BY count(*) DESC, model_family LIMIT 1) AS most_listed_model,
  min_price, max_price,
  COALESCE(CASE WHEN total > 0 THEN ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'Used') * 10000 // total + CASE WHEN 2 * ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'Used') * 10000 % total) > total THEN 1 WHEN 2 * ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'Used') * 10000 % total) = total AND ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'Used') * 10000 // total) % 2 = 1 THEN 1 ELSE 0 END) / 100 END, 0.0) AS pct_used,
  COALESCE(CASE WHEN total > 0 THEN ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'New / Open Box') * 10000 // total + CASE WHEN 2 * ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'New / Open Box') * 10000 % total) > total THEN 1 WHEN 2 * ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'New / Open Box') * 10000 % total) = total AND ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'New / Open Box') * 10000 // total) % 2 = 1 THEN 1 ELSE 0 END) / 100 END, 0.0) AS pct_new_open_box,
  COALESCE(CASE WHEN total > 0 THEN ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'Refurbished') * 10000 // total + CASE WHEN 2 * ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'Refurbished') * 10000 % total) > total THEN 1 WHEN 2 * ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'Refurbished') * 10000 % total) = total AND ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'Refurbished') * 10000 // total) % 2 = 1 THEN 1 ELSE 0 END) / 100 END, 0.0) AS pct_refurbished,
  COALESCE(CASE WHEN total > 0 THEN ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'For Parts') * 10000 // total + CASE WHEN 2 * ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'For Parts') * 10000 % total) > total THEN 1 WHEN 2 * ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'For Parts') * 10000 % total) = total AND ((SELECT count(*) FROM cleaned_listings WHERE condition_group = 'For Parts') * 10000 // total) % 2 = 1 THEN 1 ELSE 0 END) / 100 END, 0.0) AS pct_for_parts,
  (SELECT list(us_state ORDER BY n DESC, us_state)[1:4] FROM (SELECT us_state, count(*) AS n FROM cleaned_listings GROUP BY us_state) s) AS top_states,
  CASE WHEN total > 0 THEN (without_was_price * 10000 // total + CASE WHEN 2 * (without_was_price * 10000 % total) > total THEN 1 WHEN 2 * (without_was_price * 10000 % total) = total AND (without_was_price * 10000 // total) % 2 = 1 THEN 1 ELSE 0 END) / 100 END AS pct_without_was_price
FROM t
