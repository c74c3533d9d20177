SELECT count(*) AS rows_read, 19 AS columns_after_clean, count(*) AS rows_written FROM cleaned_listings
