SELECT * FROM cleaned_listings
