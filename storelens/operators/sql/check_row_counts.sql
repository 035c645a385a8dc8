-- check_row_counts: exact row count of each raw table against its expectation.
SELECT 'row_count' AS check_id, 'shop_orders' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '610176' AS expected, CASE WHEN coalesce(count(*) = 610176, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
UNION ALL
SELECT 'row_count' AS check_id, 'shop_orders_core' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '583550' AS expected, CASE WHEN coalesce(count(*) = 583550, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'row_count' AS check_id, 'shop_order_lines' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '650515' AS expected, CASE WHEN coalesce(count(*) = 650515, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'row_count' AS check_id, 'social_campaign_daily' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '3563' AS expected, CASE WHEN coalesce(count(*) = 3563, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_campaign_daily
UNION ALL
SELECT 'row_count' AS check_id, 'social_account_daily' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '365' AS expected, CASE WHEN coalesce(count(*) = 365, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_account_daily
UNION ALL
SELECT 'row_count' AS check_id, 'social_adset_monthly' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '1749' AS expected, CASE WHEN coalesce(count(*) = 1749, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_adset_monthly
UNION ALL
SELECT 'row_count' AS check_id, 'search_keyword_monthly' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '1032' AS expected, CASE WHEN coalesce(count(*) = 1032, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM search_keyword_monthly
UNION ALL
SELECT 'row_count' AS check_id, 'shopping_product_monthly' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '261' AS expected, CASE WHEN coalesce(count(*) = 261, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shopping_product_monthly
UNION ALL
SELECT 'row_count' AS check_id, 'ad_spend_daily' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '1829' AS expected, CASE WHEN coalesce(count(*) = 1829, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM ad_spend_daily
UNION ALL
SELECT 'row_count' AS check_id, 'web_traffic_monthly' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '2301' AS expected, CASE WHEN coalesce(count(*) = 2301, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM web_traffic_monthly
UNION ALL
SELECT 'row_count' AS check_id, 'retail_weekly' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '1272' AS expected, CASE WHEN coalesce(count(*) = 1272, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM retail_weekly
