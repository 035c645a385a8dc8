-- reconcile_row_counts: stored row counts against the expected counts.
SELECT 'shop_orders' AS table_name, CAST(610176 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 610176 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM shop_orders
UNION ALL
SELECT 'shop_orders_core' AS table_name, CAST(583550 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 583550 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM shop_orders_core
UNION ALL
SELECT 'shop_order_lines' AS table_name, CAST(650515 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 650515 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM shop_order_lines
UNION ALL
SELECT 'social_campaign_daily' AS table_name, CAST(3563 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 3563 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM social_campaign_daily
UNION ALL
SELECT 'social_account_daily' AS table_name, CAST(365 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 365 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM social_account_daily
UNION ALL
SELECT 'social_adset_monthly' AS table_name, CAST(1749 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 1749 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM social_adset_monthly
UNION ALL
SELECT 'search_keyword_monthly' AS table_name, CAST(1032 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 1032 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM search_keyword_monthly
UNION ALL
SELECT 'shopping_product_monthly' AS table_name, CAST(261 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 261 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM shopping_product_monthly
UNION ALL
SELECT 'ad_spend_daily' AS table_name, CAST(1829 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 1829 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM ad_spend_daily
UNION ALL
SELECT 'web_traffic_monthly' AS table_name, CAST(2301 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 2301 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM web_traffic_monthly
UNION ALL
SELECT 'retail_weekly' AS table_name, CAST(1272 AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS loaded_rows, CASE WHEN count(*) = 1272 THEN 'PASS' ELSE 'MISMATCH' END AS status FROM retail_weekly
