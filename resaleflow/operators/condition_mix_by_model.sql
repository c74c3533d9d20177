SELECT model_family, condition_group, listings, CASE WHEN model_total > 0 THEN (listings * 10000 // model_total + CASE WHEN 2 * (listings * 10000 % model_total) > model_total THEN 1 WHEN 2 * (listings * 10000 % model_total) = model_total AND (listings * 10000 // model_total) % 2 = 1 THEN 1 ELSE 0 END) / 100 END AS pct_of_model
FROM (SELECT model_family, condition_group, count(*) AS listings,
             sum(count(*)) OVER (PARTITION BY model_family) AS model_total
      FROM cleaned_listings WHERE model_family IS NOT NULL GROUP BY model_family, condition_group) g
