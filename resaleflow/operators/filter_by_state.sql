SELECT * FROM cleaned_listings WHERE us_state = 'TX'
