SELECT CAST(COALESCE(sum(sold), 0) AS BIGINT) AS sum_sold FROM cleaned_listings
