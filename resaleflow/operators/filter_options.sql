SELECT DISTINCT 'model' AS dimension, model_family AS value FROM cleaned_listings WHERE model_family IS NOT NULL
UNION ALL
SELECT DISTINCT 'state' AS dimension, us_state AS value FROM cleaned_listings
