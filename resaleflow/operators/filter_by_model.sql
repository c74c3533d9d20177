SELECT * FROM cleaned_listings WHERE model_family = 'iPhone 12 Pro'
