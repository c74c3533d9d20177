SELECT model_family, count(*) AS listings FROM cleaned_listings WHERE model_family IS NOT NULL
GROUP BY model_family ORDER BY listings DESC, model_family LIMIT 1
