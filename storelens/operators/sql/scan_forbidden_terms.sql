-- scan_forbidden_terms: rows whose joined, lower-cased text mentions a forbidden term.
WITH per AS (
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
       '0' AS expected, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM all_rows
