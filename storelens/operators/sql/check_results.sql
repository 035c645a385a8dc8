-- check_results: detail rows of every raw-data check.
SELECT * FROM (SELECT 'row_count' AS check_id, 'shop_orders' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '610176' AS expected, CASE WHEN coalesce(count(*) = 610176, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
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
SELECT 'row_count' AS check_id, 'retail_weekly' AS table_name, 'rows' AS subject, CAST(count(*) AS VARCHAR) AS observed, '1272' AS expected, CASE WHEN coalesce(count(*) = 1272, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM retail_weekly) AS c0
UNION ALL
SELECT * FROM (SELECT 'date_range' AS check_id, 'shop_orders' AS table_name, 'timestamp' AS subject, CAST(min(CAST(timezone('UTC', "timestamp") AS DATE)) AS VARCHAR) || '..' || CAST(max(CAST(timezone('UTC', "timestamp") AS DATE)) AS VARCHAR) AS observed, '2019-01-01..2020-12-31' AS expected, CASE WHEN coalesce(min(CAST(timezone('UTC', "timestamp") AS DATE)) >= DATE '2019-01-01' AND max(CAST(timezone('UTC', "timestamp") AS DATE)) <= DATE '2020-12-31', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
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
SELECT 'date_range' AS check_id, 'retail_weekly' AS table_name, 'week_ending_date' AS subject, CAST(min("week_ending_date") AS VARCHAR) || '..' || CAST(max("week_ending_date") AS VARCHAR) AS observed, '2019-01-05..2021-01-02' AS expected, CASE WHEN coalesce(min("week_ending_date") >= DATE '2019-01-05' AND max("week_ending_date") <= DATE '2021-01-02', false) THEN 'PASS' ELSE 'FAIL' END AS status FROM retail_weekly) AS c1
UNION ALL
SELECT * FROM (SELECT 'key_nulls' AS check_id, 'shop_orders' AS table_name, 'order_id' AS subject, CAST(count(*) FILTER (WHERE "order_id" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "order_id" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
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
SELECT 'key_nulls' AS check_id, 'retail_weekly' AS table_name, 'upc' AS subject, CAST(count(*) FILTER (WHERE "upc" IS NULL) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE "upc" IS NULL) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM retail_weekly) AS c2
UNION ALL
SELECT * FROM (WITH per AS (
SELECT 'shop_orders' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("order_id", ''), coalesce("customer_email", ''), coalesce("status", ''), coalesce("day_of_week", ''), coalesce("device", ''), coalesce("channel", ''), coalesce("source", ''), coalesce("metro", ''), coalesce("campaign", ''), coalesce("current_device", ''), coalesce("current_channel", ''), coalesce("current_source", ''), coalesce("current_metro", ''), coalesce("current_campaign", ''), coalesce("transaction_id", ''), coalesce("order_source", ''), coalesce("state", ''), coalesce("country_code", ''), coalesce("currency", ''), coalesce("fulfillment_status", ''), coalesce("user_id", ''), coalesce("user", ''), coalesce("location_id", ''), coalesce("pos_id", ''), coalesce("processiong_method", ''), coalesce("source_identifier", ''), coalesce("gateway", ''), coalesce("location", ''), coalesce("pos", ''), coalesce("app_id", ''), coalesce("cancel_reason", ''), coalesce("sales_channel_id", ''), coalesce("sales_channel", ''), coalesce("customer_id", ''))), 'lumivera')) AS n FROM shop_orders
UNION ALL
SELECT 'shop_orders_core' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("order_id", ''), coalesce("customer_email", ''), coalesce("status", ''), coalesce("day_of_week", ''), coalesce("device", ''), coalesce("channel", ''), coalesce("source", ''), coalesce("metro", ''), coalesce("campaign", ''), coalesce("current_device", ''), coalesce("current_channel", ''), coalesce("current_source", ''), coalesce("current_metro", ''), coalesce("current_campaign", ''), coalesce("transaction_id", ''), coalesce("order_source", ''), coalesce("state", ''), coalesce("country_code", ''), coalesce("currency", ''), coalesce("fulfillment_status", ''), coalesce("user_id", ''), coalesce("user", ''), coalesce("location_id", ''), coalesce("pos_id", ''), coalesce("processiong_method", ''), coalesce("source_identifier", ''), coalesce("gateway", ''), coalesce("location", ''), coalesce("pos", ''), coalesce("app_id", ''), coalesce("cancel_reason", ''), coalesce("sales_channel_id", ''), coalesce("sales_channel", ''), coalesce("customer_id", ''))), 'lumivera')) AS n FROM shop_orders_core
UNION ALL
SELECT 'shop_order_lines' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("order_id", ''), coalesce("transaction_id", ''), coalesce("order_source", ''), coalesce("status", ''), coalesce("fulfillment_status", ''), coalesce("customer_email", ''), coalesce("base_product_id", ''), coalesce("variant_id", ''), coalesce("sku", ''), coalesce("product", ''), coalesce("normalized_base_product_id", ''), coalesce("normalized_variant_id", ''), coalesce("normalized_sku", ''), coalesce("normalized_product_name", ''), coalesce("product_family", ''), coalesce("product_form", ''), coalesce("product_mapping_status", ''), coalesce("mapping_key_used", ''), coalesce("mapping_notes", ''))), 'lumivera')) AS n FROM shop_order_lines
UNION ALL
SELECT 'social_campaign_daily' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("campaign_name", ''), coalesce("ad_set_budget_type", ''), coalesce("campaign_delivery", ''))), 'lumivera')) AS n FROM social_campaign_daily
UNION ALL
SELECT 'social_account_daily' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("account_name", ''))), 'lumivera')) AS n FROM social_account_daily
UNION ALL
SELECT 'social_adset_monthly' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("month_start_end", ''), coalesce("month", ''), coalesce("ad_set_id", ''), coalesce("campaign_id", ''), coalesce("starts", ''), coalesce("ends", ''), coalesce("audience_type", ''))), 'lumivera')) AS n FROM social_adset_monthly
UNION ALL
SELECT 'search_keyword_monthly' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("account", ''), coalesce("campaign_type", ''), coalesce("keyword_category", ''), coalesce("currency", ''))), 'lumivera')) AS n FROM search_keyword_monthly
UNION ALL
SELECT 'shopping_product_monthly' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("account", ''), coalesce("campaign_type", ''), coalesce("item_id", ''), coalesce("product_type_level1", ''), coalesce("currency", ''))), 'lumivera')) AS n FROM shopping_product_monthly
UNION ALL
SELECT 'ad_spend_daily' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("platform", ''))), 'lumivera')) AS n FROM ad_spend_daily
UNION ALL
SELECT 'web_traffic_monthly' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("source_medium", ''))), 'lumivera')) AS n FROM web_traffic_monthly
UNION ALL
SELECT 'retail_weekly' AS t, count(*) FILTER (WHERE contains(lower(concat_ws(' ', coalesce("fiscal_week", ''), coalesce("upc", ''), coalesce("retailer_item_number", ''), coalesce("item_description", ''))), 'lumivera')) AS n FROM retail_weekly
),
all_rows AS (SELECT t, n FROM per UNION ALL SELECT 'all', sum(n) FROM per)
SELECT 'forbidden_terms' AS check_id, t AS table_name, 'rows' AS subject, CAST(CAST(n AS BIGINT) AS VARCHAR) AS observed,
       '0' AS expected, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM all_rows) AS c3
UNION ALL
SELECT * FROM (SELECT 'lookup_size' AS check_id, 'product_map' AS table_name, 'rows' AS subject,
       CAST(count(*) AS VARCHAR) AS observed, '75' AS expected,
       CASE WHEN count(*) = 75 THEN 'PASS' ELSE 'FAIL' END AS status FROM product_map
UNION ALL
SELECT 'lookup_size', 'product_map', 'distinct_products', CAST(count(DISTINCT anonymized_product_code) AS VARCHAR),
       '42', CASE WHEN count(DISTINCT anonymized_product_code) = 42 THEN 'PASS' ELSE 'FAIL' END FROM product_map) AS c4
UNION ALL
SELECT * FROM (WITH c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE product_mapping_status = 'mapped') AS mapped,
           count(*) FILTER (WHERE product_mapping_status = 'unmapped') AS unmapped,
           count(*) FILTER (WHERE product_mapping_status = 'review_required') AS review
    FROM shop_order_lines
)
SELECT 'mapping_coverage' AS check_id, 'shop_order_lines' AS table_name, 'mapped' AS subject,
       CAST(mapped AS VARCHAR) AS observed, CAST(total AS VARCHAR) AS expected,
       CASE WHEN mapped = total THEN 'PASS' ELSE 'FAIL' END AS status FROM c
UNION ALL SELECT 'mapping_coverage', 'shop_order_lines', 'unmapped', CAST(unmapped AS VARCHAR), '0',
       CASE WHEN unmapped = 0 THEN 'PASS' ELSE 'FAIL' END FROM c
UNION ALL SELECT 'mapping_coverage', 'shop_order_lines', 'review_required', CAST(review AS VARCHAR), '0',
       CASE WHEN review = 0 THEN 'PASS' ELSE 'FAIL' END FROM c) AS c5
UNION ALL
SELECT * FROM (WITH l AS (SELECT DISTINCT product_family AS v FROM shop_order_lines),
k AS (SELECT DISTINCT product_family AS v FROM product_map),
lo AS (SELECT v FROM l WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.v IS NOT DISTINCT FROM l.v)),
ko AS (SELECT v FROM k WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.v IS NOT DISTINCT FROM k.v))
SELECT 'family_domain' AS check_id, 'shop_order_lines' AS table_name, v AS subject, 'lines_only' AS observed,
       'both' AS expected, 'FAIL' AS status FROM lo
UNION ALL SELECT 'family_domain', 'shop_order_lines', v, 'lookup_only', 'both', 'INFO' FROM ko
UNION ALL SELECT 'family_domain', 'shop_order_lines', '*', CAST(count(*) AS VARCHAR), '0',
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END FROM lo) AS c6
UNION ALL
SELECT * FROM (SELECT 'lookup_orphans' AS check_id, 'shop_order_lines' AS table_name, 'normalized_product_name' AS subject,
       CAST(count(DISTINCT l.normalized_product_name) AS VARCHAR) AS observed, '0' AS expected,
       CASE WHEN count(DISTINCT l.normalized_product_name) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM shop_order_lines AS l
WHERE l.normalized_product_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_map AS p WHERE p.anonymized_product_name = l.normalized_product_name)) AS c7
UNION ALL
SELECT * FROM (SELECT 'masked_values' AS check_id, 'shop_order_lines' AS table_name, 'sku' AS subject, CAST(count(*) FILTER (WHERE sku IS NOT NULL AND NOT regexp_full_match(sku, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE sku IS NOT NULL AND NOT regexp_full_match(sku, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'masked_values' AS check_id, 'shop_order_lines' AS table_name, 'product' AS subject, CAST(count(*) FILTER (WHERE product IS NOT NULL AND NOT regexp_full_match(product, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE product IS NOT NULL AND NOT regexp_full_match(product, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'masked_values' AS check_id, 'shop_order_lines' AS table_name, 'normalized_sku' AS subject, CAST(count(*) FILTER (WHERE normalized_sku IS NOT NULL AND NOT regexp_full_match(normalized_sku, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE normalized_sku IS NOT NULL AND NOT regexp_full_match(normalized_sku, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'masked_values' AS check_id, 'shop_order_lines' AS table_name, 'normalized_product_name' AS subject, CAST(count(*) FILTER (WHERE normalized_product_name IS NOT NULL AND NOT regexp_full_match(normalized_product_name, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE normalized_product_name IS NOT NULL AND NOT regexp_full_match(normalized_product_name, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines) AS c8
UNION ALL
SELECT * FROM (SELECT 'bundle_agreement' AS check_id, 'shop_order_lines' AS table_name, 'is_bundle' AS subject,
       CAST(count(*) AS VARCHAR) AS observed, '0' AS expected,
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM shop_order_lines AS l JOIN product_map AS p ON l.normalized_product_name = p.anonymized_product_name
WHERE l.is_bundle IS NOT NULL AND p.is_bundle IS NOT NULL AND l.is_bundle <> p.is_bundle) AS c9
UNION ALL
SELECT * FROM (SELECT 'bundle_implication' AS check_id, 'shop_order_lines' AS table_name, 'is_bundle' AS subject, CAST(count(*) FILTER (WHERE product_family = 'bundle' AND NOT coalesce(is_bundle, false)) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE product_family = 'bundle' AND NOT coalesce(is_bundle, false)) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines) AS c10
UNION ALL
SELECT * FROM (SELECT 'item_id_format' AS check_id, 'shopping_product_monthly' AS table_name, 'item_id' AS subject, CAST(count(*) FILTER (WHERE item_id IS NOT NULL AND NOT regexp_full_match(item_id, '(PRODUCT_ID|VARIANT_ID|SKU|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE item_id IS NOT NULL AND NOT regexp_full_match(item_id, '(PRODUCT_ID|VARIANT_ID|SKU|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shopping_product_monthly) AS c11
UNION ALL
SELECT * FROM (SELECT 'exclusions' AS check_id, 'shop_orders_core' AS table_name, 'order_source' AS subject, CAST(count(*) FILTER (WHERE order_source IN ('draft_order', '5550101', '5550202')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE order_source IN ('draft_order', '5550101', '5550202')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'exclusions' AS check_id, 'shop_order_lines' AS table_name, 'order_source' AS subject, CAST(count(*) FILTER (WHERE order_source IN ('draft_order', '5550101', '5550202')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE order_source IN ('draft_order', '5550101', '5550202')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'exclusions' AS check_id, 'shop_orders_core' AS table_name, 'order_id' AS subject, CAST(count(*) FILTER (WHERE false) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE false) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'exclusions' AS check_id, 'shop_order_lines' AS table_name, 'order_id' AS subject, CAST(count(*) FILTER (WHERE false) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE false) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines) AS c12
UNION ALL
SELECT * FROM (SELECT 'raw_emails' AS check_id, 'shop_orders' AS table_name, 'customer_email' AS subject, CAST(count(*) FILTER (WHERE customer_email LIKE '%@%') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE customer_email LIKE '%@%') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
UNION ALL
SELECT 'raw_emails' AS check_id, 'shop_orders_core' AS table_name, 'customer_email' AS subject, CAST(count(*) FILTER (WHERE customer_email LIKE '%@%') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE customer_email LIKE '%@%') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'raw_emails' AS check_id, 'shop_order_lines' AS table_name, 'customer_email' AS subject, CAST(count(*) FILTER (WHERE customer_email LIKE '%@%') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE customer_email LIKE '%@%') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines) AS c13
UNION ALL
SELECT * FROM (SELECT 'state_sentinel' AS check_id, 'shop_orders' AS table_name, 'state' AS subject, CAST(count(*) FILTER (WHERE upper(state) = 'QQX') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE upper(state) = 'QQX') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
UNION ALL
SELECT 'state_sentinel' AS check_id, 'shop_orders_core' AS table_name, 'state' AS subject, CAST(count(*) FILTER (WHERE upper(state) = 'QQX') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE upper(state) = 'QQX') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core) AS c14
UNION ALL
SELECT * FROM (SELECT 'core_subset' AS check_id, 'shop_orders_core' AS table_name, 'rows' AS subject,
       CAST(c.n AS VARCHAR) AS observed, '<= ' || CAST(a.n AS VARCHAR) AS expected,
       CASE WHEN c.n <= a.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS n FROM shop_orders_core) AS c, (SELECT count(*) AS n FROM shop_orders) AS a) AS c15
UNION ALL
SELECT * FROM (SELECT 'orphan_orders' AS check_id, 'shop_order_lines' AS table_name, 'order_id' AS subject,
       CAST(count(DISTINCT l.order_id) AS VARCHAR) AS observed, '0' AS expected,
       CASE WHEN count(DISTINCT l.order_id) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM shop_order_lines AS l
WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders AS o WHERE o.order_id = l.order_id)) AS c16
UNION ALL
SELECT * FROM (WITH present AS (SELECT DISTINCT platform AS v FROM ad_spend_daily),
wanted AS (SELECT unnest(['bing', 'facebook', 'google_ads', 'pinterest']) AS v),
missing AS (SELECT v FROM wanted WHERE v NOT IN (SELECT v FROM present WHERE v IS NOT NULL)),
extra AS (SELECT v FROM present WHERE v IS NULL OR v NOT IN (SELECT v FROM wanted))
SELECT 'platforms' AS check_id, 'ad_spend_daily' AS table_name, v AS subject, 'missing' AS observed,
       'present' AS expected, 'FAIL' AS status FROM missing
UNION ALL SELECT 'platforms', 'ad_spend_daily', v, 'extra', 'absent', 'WARN' FROM extra
UNION ALL SELECT 'platforms', 'ad_spend_daily', '*', CAST(count(*) AS VARCHAR), '0',
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END FROM missing) AS c17
