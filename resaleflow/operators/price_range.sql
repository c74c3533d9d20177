SELECT min(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS min_price, max(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS max_price FROM cleaned_listings
