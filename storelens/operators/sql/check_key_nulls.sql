-- check_key_nulls: NULL count of each raw table's key columns.
SELECT 'key_nulls' AS check_id, 'shop_orders' AS table_name, 'order_id' AS subject, CAST(count(*) FILTER (WHERE "order_id" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "order_id" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
UNION ALL
SELECT 'key_nulls' AS check_id, 'shop_orders' AS table_name, 'timestamp' AS subject, CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "timestamp" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
UNION ALL
SELECT 'key_nulls' AS check_id, 'shop_orders_core' AS table_name, 'order_id' AS subject, CAST(count(*) FILTER (WHERE "order_id" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "order_id" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'key_nulls' AS check_id, 'shop_orders_core' AS table_name, 'timestamp' AS subject, CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "timestamp" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'key_nulls' AS check_id, 'shop_order_lines' AS table_name, 'order_id' AS subject, CAST(count(*) FILTER (WHERE "order_id" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "order_id" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'key_nulls' AS check_id, 'shop_order_lines' AS table_name, 'timestamp' AS subject, CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "timestamp" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'key_nulls' AS check_id, 'social_campaign_daily' AS table_name, 'reporting_starts' AS subject, CAST(count(*) FILTER (WHERE "reporting_starts" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "reporting_starts" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_campaign_daily
UNION ALL
SELECT 'key_nulls' AS check_id, 'social_campaign_daily' AS table_name, 'campaign_name' AS subject, CAST(count(*) FILTER (WHERE "campaign_name" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "campaign_name" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_campaign_daily
UNION ALL
SELECT 'key_nulls' AS check_id, 'social_account_daily' AS table_name, 'reporting_starts' AS subject, CAST(count(*) FILTER (WHERE "reporting_starts" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "reporting_starts" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_account_daily
UNION ALL
SELECT 'key_nulls' AS check_id, 'social_adset_monthly' AS table_name, 'date' AS subject, CAST(count(*) FILTER (WHERE "date" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "date" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_adset_monthly
UNION ALL
SELECT 'key_nulls' AS check_id, 'social_adset_monthly' AS table_name, 'ad_set_id' AS subject, CAST(count(*) FILTER (WHERE "ad_set_id" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "ad_set_id" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_adset_monthly
UNION ALL
SELECT 'key_nulls' AS check_id, 'search_keyword_monthly' AS table_name, 'month' AS subject, CAST(count(*) FILTER (WHERE "month" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "month" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM search_keyword_monthly
UNION ALL
SELECT 'key_nulls' AS check_id, 'search_keyword_monthly' AS table_name, 'keyword_category' AS subject, CAST(count(*) FILTER (WHERE "keyword_category" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "keyword_category" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM search_keyword_monthly
UNION ALL
SELECT 'key_nulls' AS check_id, 'shopping_product_monthly' AS table_name, 'month' AS subject, CAST(count(*) FILTER (WHERE "month" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "month" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shopping_product_monthly
UNION ALL
SELECT 'key_nulls' AS check_id, 'shopping_product_monthly' AS table_name, 'item_id' AS subject, CAST(count(*) FILTER (WHERE "item_id" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "item_id" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shopping_product_monthly
UNION ALL
SELECT 'key_nulls' AS check_id, 'ad_spend_daily' AS table_name, 'date' AS subject, CAST(count(*) FILTER (WHERE "date" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "date" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM ad_spend_daily
UNION ALL
SELECT 'key_nulls' AS check_id, 'ad_spend_daily' AS table_name, 'platform' AS subject, CAST(count(*) FILTER (WHERE "platform" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "platform" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM ad_spend_daily
UNION ALL
SELECT 'key_nulls' AS check_id, 'web_traffic_monthly' AS table_name, 'month_of_year' AS subject, CAST(count(*) FILTER (WHERE "month_of_year" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "month_of_year" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM web_traffic_monthly
UNION ALL
SELECT 'key_nulls' AS check_id, 'web_traffic_monthly' AS table_name, 'source_medium' AS subject, CAST(count(*) FILTER (WHERE "source_medium" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "source_medium" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM web_traffic_monthly
UNION ALL
SELECT 'key_nulls' AS check_id, 'retail_weekly' AS table_name, 'week_ending_date' AS subject, CAST(count(*) FILTER (WHERE "week_ending_date" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "week_ending_date" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM retail_weekly
UNION ALL
SELECT 'key_nulls' AS check_id, 'retail_weekly' AS table_name, 'upc' AS subject, CAST(count(*) FILTER (WHERE "upc" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "upc" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM retail_weekly
