SELECT export_file,
  count(*) AS rows,
  count(*) FILTER (WHERE delay_s > 7 * 86400) AS late_rows,
  CAST(floor(max(delay_s) / 86400) AS BIGINT) AS max_days_late,
  min(scraped_at) AS oldest_scrape,
  max(scraped_at) AS newest_scrape
FROM (
  SELECT export_file, scraped_at,
    epoch(CAST(regexp_extract(export_file, '(\d{4}-\d{2}-\d{2})', 1) || ' 00:00:00+00' AS TIMESTAMPTZ)) - epoch(scraped_at) AS delay_s
  FROM listings
) t
GROUP BY export_file
