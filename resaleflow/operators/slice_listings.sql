SELECT * FROM cleaned_listings WHERE model_family = 'iPhone 14 Pro Max' AND us_state = 'CA'
