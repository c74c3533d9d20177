SELECT 'vw_price_by_model' AS view_name, count(DISTINCT model_family) AS row_count FROM cleaned_listings
UNION ALL SELECT 'vw_listings_by_state', count(DISTINCT us_state) FROM cleaned_listings
UNION ALL SELECT 'vw_condition_breakdown', count(DISTINCT condition_group) FROM cleaned_listings
UNION ALL SELECT 'vw_storage_vs_price', count(*) FROM (SELECT DISTINCT model_family, storage_gb_numeric FROM cleaned_listings WHERE model_family IS NOT NULL AND storage_gb_numeric > 0) s
UNION ALL SELECT 'vw_top_sellers', least(count(DISTINCT seller), 20) FROM cleaned_listings
UNION ALL SELECT 'vw_kpi_summary', 1
