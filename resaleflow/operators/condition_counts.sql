SELECT condition_group, count(*) AS listings FROM cleaned_listings GROUP BY condition_group
