SELECT listing_id, scraped_at, condition, condition_group FROM cleaned_listings
