SELECT seller, units_sold, CAST(row_number() OVER (ORDER BY units_sold DESC, seller) AS INTEGER) AS rank
FROM (SELECT seller, CAST(sum(sold) AS BIGINT) AS units_sold FROM cleaned_listings WHERE seller IS NOT NULL GROUP BY seller) s
ORDER BY units_sold DESC, seller LIMIT 20
