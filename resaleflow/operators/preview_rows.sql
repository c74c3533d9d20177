SELECT model_family, price, condition_group, price_per_gb, is_discounted FROM cleaned_listings
ORDER BY model_family NULLS FIRST, price NULLS FIRST, condition_group NULLS FIRST, price_per_gb NULLS FIRST, is_discounted NULLS FIRST
LIMIT 5
