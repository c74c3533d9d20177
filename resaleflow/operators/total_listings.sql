SELECT count(*) AS total FROM cleaned_listings
