-- check_date_ranges: min and max UTC date of each raw table within its allowed range.
SELECT 'date_range' AS check_id, 'shop_orders' AS table_name, 'timestamp' AS subject, CAST(min(CAST(timezone('UTC', "timestamp") AS DATE)) AS VARCHAR) || '..' || CAST(max(CAST(timezone('UTC', "timestamp") AS DATE)) AS VARCHAR) AS observed, '2019-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min(CAST(timezone('UTC', "timestamp") AS DATE)) >= DATE '2019-01-01' AND max(CAST(timezone('UTC', "timestamp") AS DATE)) <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
UNION ALL
SELECT 'date_range' AS check_id, 'shop_orders_core' AS table_name, 'timestamp' AS subject, CAST(min(CAST(timezone('UTC', "timestamp") AS DATE)) AS VARCHAR) || '..' || CAST(max(CAST(timezone('UTC', "timestamp") AS DATE)) AS VARCHAR) AS observed, '2019-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min(CAST(timezone('UTC', "timestamp") AS DATE)) >= DATE '2019-01-01' AND max(CAST(timezone('UTC', "timestamp") AS DATE)) <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'date_range' AS check_id, 'shop_order_lines' AS table_name, 'timestamp' AS subject, CAST(min(CAST(timezone('UTC', "timestamp") AS DATE)) AS VARCHAR) || '..' || CAST(max(CAST(timezone('UTC', "timestamp") AS DATE)) AS VARCHAR) AS observed, '2019-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min(CAST(timezone('UTC', "timestamp") AS DATE)) >= DATE '2019-01-01' AND max(CAST(timezone('UTC', "timestamp") AS DATE)) <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'date_range' AS check_id, 'social_campaign_daily' AS table_name, 'reporting_starts' AS subject, CAST(min("reporting_starts") AS VARCHAR) || '..' || CAST(max("reporting_starts") AS VARCHAR) AS observed, '2020-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min("reporting_starts") >= DATE '2020-01-01' AND max("reporting_starts") <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_campaign_daily
UNION ALL
SELECT 'date_range' AS check_id, 'social_account_daily' AS table_name, 'reporting_starts' AS subject, CAST(min("reporting_starts") AS VARCHAR) || '..' || CAST(max("reporting_starts") AS VARCHAR) AS observed, '2019-01-01..2019-12-31' AS expected, CASE WHEN coalesce(min("reporting_starts") >= DATE '2019-01-01' AND max("reporting_starts") <= DATE '2019-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_account_daily
UNION ALL
SELECT 'date_range' AS check_id, 'social_adset_monthly' AS table_name, 'date' AS subject, CAST(min("date") AS VARCHAR) || '..' || CAST(max("date") AS VARCHAR) AS observed, '2019-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min("date") >= DATE '2019-01-01' AND max("date") <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM social_adset_monthly
UNION ALL
SELECT 'date_range' AS check_id, 'search_keyword_monthly' AS table_name, 'month' AS subject, CAST(min("month") AS VARCHAR) || '..' || CAST(max("month") AS VARCHAR) AS observed, '2019-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min("month") >= DATE '2019-01-01' AND max("month") <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM search_keyword_monthly
UNION ALL
SELECT 'date_range' AS check_id, 'shopping_product_monthly' AS table_name, 'month' AS subject, CAST(min("month") AS VARCHAR) || '..' || CAST(max("month") AS VARCHAR) AS observed, '2019-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min("month") >= DATE '2019-01-01' AND max("month") <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shopping_product_monthly
UNION ALL
SELECT 'date_range' AS check_id, 'ad_spend_daily' AS table_name, 'date' AS subject, CAST(min("date") AS VARCHAR) || '..' || CAST(max("date") AS VARCHAR) AS observed, '2019-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min("date") >= DATE '2019-01-01' AND max("date") <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM ad_spend_daily
UNION ALL
SELECT 'date_range' AS check_id, 'web_traffic_monthly' AS table_name, 'month_of_year' AS subject, CAST(min("month_of_year") AS VARCHAR) || '..' || CAST(max("month_of_year") AS VARCHAR) AS observed, '2019-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min("month_of_year") >= DATE '2019-01-01' AND max("month_of_year") <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM web_traffic_monthly
UNION ALL
SELECT 'date_range' AS check_id, 'retail_weekly' AS table_name, 'week_ending_date' AS subject, CAST(min("week_ending_date") AS VARCHAR) || '..' || CAST(max("week_ending_date") AS VARCHAR) AS observed, '2019-01-05..2021-01-02' AS expected, CASE WHEN coalesce(min("week_ending_date") >= DATE '2019-01-05' AND max("week_ending_date") <= DATE '2021-01-02', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM retail_weekly
