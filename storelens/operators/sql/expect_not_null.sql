-- expect_not_null: NULL counts of the staged tables' key columns.
SELECT 'not_null' AS test_name, 'stage_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE "order_id" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "order_id" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("order_id" AS VARCHAR) AS "order_id",
    CAST("timestamp" AS TIMESTAMPTZ) AS "order_timestamp",
    CAST("customer_email" AS VARCHAR) AS "customer_email_hash",
    CAST("revenue" AS DOUBLE) AS "revenue",
    CAST("quantity" AS BIGINT) AS "quantity",
    CAST("cost" AS DOUBLE) AS "cost",
    CAST("shipping" AS DOUBLE) AS "shipping",
    CAST("tax" AS DOUBLE) AS "tax",
    CAST("discount" AS DOUBLE) AS "discount",
    CAST("status" AS VARCHAR) AS "order_status",
    CAST("day_of_week" AS VARCHAR) AS "day_of_week",
    CAST("device" AS VARCHAR) AS "device",
    CAST("channel" AS VARCHAR) AS "channel",
    CAST("source" AS VARCHAR) AS "source",
    CAST("metro" AS VARCHAR) AS "metro",
    CAST("campaign" AS VARCHAR) AS "campaign",
    CAST("amount_refunded" AS DOUBLE) AS "amount_refunded",
    CAST("current_device" AS VARCHAR) AS "current_device",
    CAST("current_channel" AS VARCHAR) AS "current_channel",
    CAST("current_source" AS VARCHAR) AS "current_source",
    CAST("current_metro" AS VARCHAR) AS "current_metro",
    CAST("current_campaign" AS VARCHAR) AS "current_campaign",
    CAST("transaction_id" AS VARCHAR) AS "transaction_id",
    CAST("gift_card_revenue" AS DOUBLE) AS "gift_card_revenue",
    CAST("is_gift_card" AS BOOLEAN) AS "is_gift_card",
    CAST("order_source" AS VARCHAR) AS "order_source",
    CAST("state" AS VARCHAR) AS "state",
    CAST("country_code" AS VARCHAR) AS "country_code",
    CAST("line_item_count" AS BIGINT) AS "line_item_count",
    CAST("highest_priced_product" AS DOUBLE) AS "highest_priced_product",
    CAST("lowest_priced_product" AS DOUBLE) AS "lowest_priced_product",
    CAST("currency" AS VARCHAR) AS "currency",
    CAST("fulfillment_status" AS VARCHAR) AS "fulfillment_status",
    CAST("user_id" AS VARCHAR) AS "user_id",
    CAST("user" AS VARCHAR) AS "user",
    CAST("location_id" AS VARCHAR) AS "location_id",
    CAST("pos_id" AS VARCHAR) AS "pos_id",
    CAST("processiong_method" AS VARCHAR) AS "processing_method",
    CAST("source_identifier" AS VARCHAR) AS "source_identifier",
    CAST("gateway" AS VARCHAR) AS "gateway",
    CAST("location" AS VARCHAR) AS "location",
    CAST("pos" AS VARCHAR) AS "pos",
    CAST("app_id" AS VARCHAR) AS "app_id",
    CAST("cancelled_at" AS TIMESTAMPTZ) AS "cancelled_at",
    CAST("closed_at" AS TIMESTAMPTZ) AS "closed_at",
    CAST("cancel_reason" AS VARCHAR) AS "cancel_reason",
    CAST("sales_channel_id" AS VARCHAR) AS "sales_channel_id",
    CAST("sales_channel" AS VARCHAR) AS "sales_channel",
    CAST("customer_id" AS VARCHAR) AS "customer_id"
FROM shop_orders_core) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_orders' AS table_name, 'order_timestamp' AS column_name, CAST(count(*) FILTER (WHERE "order_timestamp" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "order_timestamp" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("order_id" AS VARCHAR) AS "order_id",
    CAST("timestamp" AS TIMESTAMPTZ) AS "order_timestamp",
    CAST("customer_email" AS VARCHAR) AS "customer_email_hash",
    CAST("revenue" AS DOUBLE) AS "revenue",
    CAST("quantity" AS BIGINT) AS "quantity",
    CAST("cost" AS DOUBLE) AS "cost",
    CAST("shipping" AS DOUBLE) AS "shipping",
    CAST("tax" AS DOUBLE) AS "tax",
    CAST("discount" AS DOUBLE) AS "discount",
    CAST("status" AS VARCHAR) AS "order_status",
    CAST("day_of_week" AS VARCHAR) AS "day_of_week",
    CAST("device" AS VARCHAR) AS "device",
    CAST("channel" AS VARCHAR) AS "channel",
    CAST("source" AS VARCHAR) AS "source",
    CAST("metro" AS VARCHAR) AS "metro",
    CAST("campaign" AS VARCHAR) AS "campaign",
    CAST("amount_refunded" AS DOUBLE) AS "amount_refunded",
    CAST("current_device" AS VARCHAR) AS "current_device",
    CAST("current_channel" AS VARCHAR) AS "current_channel",
    CAST("current_source" AS VARCHAR) AS "current_source",
    CAST("current_metro" AS VARCHAR) AS "current_metro",
    CAST("current_campaign" AS VARCHAR) AS "current_campaign",
    CAST("transaction_id" AS VARCHAR) AS "transaction_id",
    CAST("gift_card_revenue" AS DOUBLE) AS "gift_card_revenue",
    CAST("is_gift_card" AS BOOLEAN) AS "is_gift_card",
    CAST("order_source" AS VARCHAR) AS "order_source",
    CAST("state" AS VARCHAR) AS "state",
    CAST("country_code" AS VARCHAR) AS "country_code",
    CAST("line_item_count" AS BIGINT) AS "line_item_count",
    CAST("highest_priced_product" AS DOUBLE) AS "highest_priced_product",
    CAST("lowest_priced_product" AS DOUBLE) AS "lowest_priced_product",
    CAST("currency" AS VARCHAR) AS "currency",
    CAST("fulfillment_status" AS VARCHAR) AS "fulfillment_status",
    CAST("user_id" AS VARCHAR) AS "user_id",
    CAST("user" AS VARCHAR) AS "user",
    CAST("location_id" AS VARCHAR) AS "location_id",
    CAST("pos_id" AS VARCHAR) AS "pos_id",
    CAST("processiong_method" AS VARCHAR) AS "processing_method",
    CAST("source_identifier" AS VARCHAR) AS "source_identifier",
    CAST("gateway" AS VARCHAR) AS "gateway",
    CAST("location" AS VARCHAR) AS "location",
    CAST("pos" AS VARCHAR) AS "pos",
    CAST("app_id" AS VARCHAR) AS "app_id",
    CAST("cancelled_at" AS TIMESTAMPTZ) AS "cancelled_at",
    CAST("closed_at" AS TIMESTAMPTZ) AS "closed_at",
    CAST("cancel_reason" AS VARCHAR) AS "cancel_reason",
    CAST("sales_channel_id" AS VARCHAR) AS "sales_channel_id",
    CAST("sales_channel" AS VARCHAR) AS "sales_channel",
    CAST("customer_id" AS VARCHAR) AS "customer_id"
FROM shop_orders_core) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE "order_id" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "order_id" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("timestamp" AS TIMESTAMPTZ) AS "order_timestamp",
    CAST("order_id" AS VARCHAR) AS "order_id",
    CAST("transaction_id" AS VARCHAR) AS "transaction_id",
    CAST("order_source" AS VARCHAR) AS "order_source",
    CAST("status" AS VARCHAR) AS "order_status",
    CAST("fulfillment_status" AS VARCHAR) AS "fulfillment_status",
    CAST("customer_email" AS VARCHAR) AS "customer_email_hash",
    CAST("base_product_id" AS VARCHAR) AS "base_product_id",
    CAST("variant_id" AS VARCHAR) AS "variant_id",
    CAST("sku" AS VARCHAR) AS "sku",
    CAST("product" AS VARCHAR) AS "product_name",
    CAST("quantity" AS BIGINT) AS "quantity",
    CAST("revenue" AS DOUBLE) AS "revenue",
    CAST("pre_tax_price" AS DOUBLE) AS "pre_tax_price",
    CAST("tax" AS DOUBLE) AS "tax",
    CAST("shipping" AS DOUBLE) AS "shipping",
    CAST("discount" AS DOUBLE) AS "discount",
    CAST("amount_refunded" AS DOUBLE) AS "amount_refunded",
    CAST("quantity_refunded" AS BIGINT) AS "quantity_refunded",
    CAST("normalized_base_product_id" AS VARCHAR) AS "normalized_base_product_id",
    CAST("normalized_variant_id" AS VARCHAR) AS "normalized_variant_id",
    CAST("normalized_sku" AS VARCHAR) AS "normalized_sku",
    CAST("normalized_product_name" AS VARCHAR) AS "normalized_product_name",
    CAST("product_family" AS VARCHAR) AS "product_family",
    CAST("product_form" AS VARCHAR) AS "product_form",
    CAST("pack_size_months" AS BIGINT) AS "pack_size_months",
    CAST("is_bundle" AS BOOLEAN) AS "is_bundle",
    CAST("product_mapping_status" AS VARCHAR) AS "product_mapping_status",
    CAST("mapping_key_used" AS VARCHAR) AS "mapping_key_used",
    CAST("mapping_notes" AS VARCHAR) AS "mapping_notes"
FROM shop_order_lines) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_order_items' AS table_name, 'order_timestamp' AS column_name, CAST(count(*) FILTER (WHERE "order_timestamp" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "order_timestamp" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("timestamp" AS TIMESTAMPTZ) AS "order_timestamp",
    CAST("order_id" AS VARCHAR) AS "order_id",
    CAST("transaction_id" AS VARCHAR) AS "transaction_id",
    CAST("order_source" AS VARCHAR) AS "order_source",
    CAST("status" AS VARCHAR) AS "order_status",
    CAST("fulfillment_status" AS VARCHAR) AS "fulfillment_status",
    CAST("customer_email" AS VARCHAR) AS "customer_email_hash",
    CAST("base_product_id" AS VARCHAR) AS "base_product_id",
    CAST("variant_id" AS VARCHAR) AS "variant_id",
    CAST("sku" AS VARCHAR) AS "sku",
    CAST("product" AS VARCHAR) AS "product_name",
    CAST("quantity" AS BIGINT) AS "quantity",
    CAST("revenue" AS DOUBLE) AS "revenue",
    CAST("pre_tax_price" AS DOUBLE) AS "pre_tax_price",
    CAST("tax" AS DOUBLE) AS "tax",
    CAST("shipping" AS DOUBLE) AS "shipping",
    CAST("discount" AS DOUBLE) AS "discount",
    CAST("amount_refunded" AS DOUBLE) AS "amount_refunded",
    CAST("quantity_refunded" AS BIGINT) AS "quantity_refunded",
    CAST("normalized_base_product_id" AS VARCHAR) AS "normalized_base_product_id",
    CAST("normalized_variant_id" AS VARCHAR) AS "normalized_variant_id",
    CAST("normalized_sku" AS VARCHAR) AS "normalized_sku",
    CAST("normalized_product_name" AS VARCHAR) AS "normalized_product_name",
    CAST("product_family" AS VARCHAR) AS "product_family",
    CAST("product_form" AS VARCHAR) AS "product_form",
    CAST("pack_size_months" AS BIGINT) AS "pack_size_months",
    CAST("is_bundle" AS BOOLEAN) AS "is_bundle",
    CAST("product_mapping_status" AS VARCHAR) AS "product_mapping_status",
    CAST("mapping_key_used" AS VARCHAR) AS "mapping_key_used",
    CAST("mapping_notes" AS VARCHAR) AS "mapping_notes"
FROM shop_order_lines) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_social_campaigns' AS table_name, 'report_date_start' AS column_name, CAST(count(*) FILTER (WHERE "report_date_start" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "report_date_start" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("reporting_starts" AS DATE) AS "report_date_start",
    CAST("reporting_ends" AS DATE) AS "report_date_end",
    CAST("campaign_name" AS VARCHAR) AS "campaign_name",
    CAST("ad_set_budget" AS DOUBLE) AS "ad_set_budget",
    CAST("ad_set_budget_type" AS VARCHAR) AS "ad_set_budget_type",
    CAST("amount_spent_usd" AS DOUBLE) AS "amount_spent_usd",
    CAST("campaign_delivery" AS VARCHAR) AS "campaign_delivery",
    CAST("reach" AS BIGINT) AS "reach",
    CAST("impressions" AS BIGINT) AS "impressions",
    CAST("frequency" AS DOUBLE) AS "frequency",
    CAST("website_purchases" AS BIGINT) AS "website_purchases",
    CAST("website_purchases_conversion_value" AS DOUBLE) AS "website_purchases_conversion_value",
    CAST("website_purchase_roas" AS DOUBLE) AS "website_purchase_roas",
    CAST("link_clicks" AS BIGINT) AS "link_clicks",
    CAST("cost_per_purchase_usd" AS DOUBLE) AS "cost_per_purchase_usd",
    CAST("cpm_usd" AS DOUBLE) AS "cpm_usd"
FROM social_campaign_daily) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_social_campaigns' AS table_name, 'campaign_name' AS column_name, CAST(count(*) FILTER (WHERE "campaign_name" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "campaign_name" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("reporting_starts" AS DATE) AS "report_date_start",
    CAST("reporting_ends" AS DATE) AS "report_date_end",
    CAST("campaign_name" AS VARCHAR) AS "campaign_name",
    CAST("ad_set_budget" AS DOUBLE) AS "ad_set_budget",
    CAST("ad_set_budget_type" AS VARCHAR) AS "ad_set_budget_type",
    CAST("amount_spent_usd" AS DOUBLE) AS "amount_spent_usd",
    CAST("campaign_delivery" AS VARCHAR) AS "campaign_delivery",
    CAST("reach" AS BIGINT) AS "reach",
    CAST("impressions" AS BIGINT) AS "impressions",
    CAST("frequency" AS DOUBLE) AS "frequency",
    CAST("website_purchases" AS BIGINT) AS "website_purchases",
    CAST("website_purchases_conversion_value" AS DOUBLE) AS "website_purchases_conversion_value",
    CAST("website_purchase_roas" AS DOUBLE) AS "website_purchase_roas",
    CAST("link_clicks" AS BIGINT) AS "link_clicks",
    CAST("cost_per_purchase_usd" AS DOUBLE) AS "cost_per_purchase_usd",
    CAST("cpm_usd" AS DOUBLE) AS "cpm_usd"
FROM social_campaign_daily) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_social_account' AS table_name, 'report_date_start' AS column_name, CAST(count(*) FILTER (WHERE "report_date_start" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "report_date_start" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("reporting_starts" AS DATE) AS "report_date_start",
    CAST("reporting_ends" AS DATE) AS "report_date_end",
    CAST("account_name" AS VARCHAR) AS "account_name",
    CAST("reach" AS BIGINT) AS "reach",
    CAST("impressions" AS BIGINT) AS "impressions",
    CAST("frequency" AS DOUBLE) AS "frequency",
    CAST("amount_spent_usd" AS DOUBLE) AS "amount_spent_usd",
    CAST("link_clicks" AS BIGINT) AS "link_clicks",
    CAST("website_purchases" AS BIGINT) AS "website_purchases",
    CAST("website_purchases_conversion_value" AS DOUBLE) AS "website_purchases_conversion_value",
    CAST("cost_per_purchase_usd" AS DOUBLE) AS "cost_per_purchase_usd",
    CAST("website_purchase_roas" AS DOUBLE) AS "website_purchase_roas"
FROM social_account_daily) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_social_adsets' AS table_name, 'ad_set_id' AS column_name, CAST(count(*) FILTER (WHERE "ad_set_id" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "ad_set_id" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("month_start_end" AS VARCHAR) AS "month_start_end",
    CAST("month" AS VARCHAR) AS "month_label",
    CAST("date" AS DATE) AS "report_date",
    CAST("ad_set_id" AS VARCHAR) AS "ad_set_id",
    CAST("campaign_id" AS VARCHAR) AS "campaign_id",
    CAST("impressions" AS BIGINT) AS "impressions",
    CAST("amount_spent_usd" AS DOUBLE) AS "amount_spent_usd",
    CAST("starts" AS VARCHAR) AS "ad_set_start_date",
    CAST("ends" AS VARCHAR) AS "ad_set_end_date",
    CAST("cpm" AS DOUBLE) AS "cpm",
    CAST("website_purchases" AS BIGINT) AS "website_purchases",
    CAST("website_purchases_conversion_value" AS DOUBLE) AS "website_purchases_conversion_value",
    CAST("reporting_starts" AS DATE) AS "reporting_starts",
    CAST("reporting_ends" AS DATE) AS "reporting_ends",
    CAST("audience_type" AS VARCHAR) AS "audience_type"
FROM social_adset_monthly) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_social_adsets' AS table_name, 'report_date' AS column_name, CAST(count(*) FILTER (WHERE "report_date" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "report_date" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("month_start_end" AS VARCHAR) AS "month_start_end",
    CAST("month" AS VARCHAR) AS "month_label",
    CAST("date" AS DATE) AS "report_date",
    CAST("ad_set_id" AS VARCHAR) AS "ad_set_id",
    CAST("campaign_id" AS VARCHAR) AS "campaign_id",
    CAST("impressions" AS BIGINT) AS "impressions",
    CAST("amount_spent_usd" AS DOUBLE) AS "amount_spent_usd",
    CAST("starts" AS VARCHAR) AS "ad_set_start_date",
    CAST("ends" AS VARCHAR) AS "ad_set_end_date",
    CAST("cpm" AS DOUBLE) AS "cpm",
    CAST("website_purchases" AS BIGINT) AS "website_purchases",
    CAST("website_purchases_conversion_value" AS DOUBLE) AS "website_purchases_conversion_value",
    CAST("reporting_starts" AS DATE) AS "reporting_starts",
    CAST("reporting_ends" AS DATE) AS "reporting_ends",
    CAST("audience_type" AS VARCHAR) AS "audience_type"
FROM social_adset_monthly) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_search_ads' AS table_name, 'report_month' AS column_name, CAST(count(*) FILTER (WHERE "report_month" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "report_month" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("month" AS DATE) AS "report_month",
    CAST("account" AS VARCHAR) AS "account",
    CAST("campaign_type" AS VARCHAR) AS "campaign_type",
    CAST("keyword_category" AS VARCHAR) AS "keyword_category",
    CAST("currency" AS VARCHAR) AS "currency",
    CAST("cost" AS DOUBLE) AS "cost",
    CAST("impressions" AS BIGINT) AS "impressions",
    CAST("ctr" AS DOUBLE) AS "ctr",
    CAST("avg_cpc" AS DOUBLE) AS "avg_cpc",
    CAST("conversions" AS DOUBLE) AS "conversions",
    CAST("conv_rate" AS DOUBLE) AS "conversion_rate",
    CAST("conv_value" AS DOUBLE) AS "conversion_value",
    CAST("conv_value_per_cost" AS DOUBLE) AS "conversion_value_per_cost",
    CAST("cost_per_conv" AS DOUBLE) AS "cost_per_conversion"
FROM search_keyword_monthly) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_search_ads' AS table_name, 'keyword_category' AS column_name, CAST(count(*) FILTER (WHERE "keyword_category" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "keyword_category" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("month" AS DATE) AS "report_month",
    CAST("account" AS VARCHAR) AS "account",
    CAST("campaign_type" AS VARCHAR) AS "campaign_type",
    CAST("keyword_category" AS VARCHAR) AS "keyword_category",
    CAST("currency" AS VARCHAR) AS "currency",
    CAST("cost" AS DOUBLE) AS "cost",
    CAST("impressions" AS BIGINT) AS "impressions",
    CAST("ctr" AS DOUBLE) AS "ctr",
    CAST("avg_cpc" AS DOUBLE) AS "avg_cpc",
    CAST("conversions" AS DOUBLE) AS "conversions",
    CAST("conv_rate" AS DOUBLE) AS "conversion_rate",
    CAST("conv_value" AS DOUBLE) AS "conversion_value",
    CAST("conv_value_per_cost" AS DOUBLE) AS "conversion_value_per_cost",
    CAST("cost_per_conv" AS DOUBLE) AS "cost_per_conversion"
FROM search_keyword_monthly) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_shopping_ads' AS table_name, 'report_month' AS column_name, CAST(count(*) FILTER (WHERE "report_month" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "report_month" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("month" AS DATE) AS "report_month",
    CAST("account" AS VARCHAR) AS "account",
    CAST("campaign_type" AS VARCHAR) AS "campaign_type",
    CAST("item_id" AS VARCHAR) AS "item_id",
    CAST("product_type_level1" AS VARCHAR) AS "product_type_level1",
    CAST("currency" AS VARCHAR) AS "currency",
    CAST("cost" AS DOUBLE) AS "cost",
    CAST("impressions" AS BIGINT) AS "impressions",
    CAST("ctr" AS DOUBLE) AS "ctr",
    CAST("avg_cpc" AS DOUBLE) AS "avg_cpc",
    CAST("conversions" AS DOUBLE) AS "conversions",
    CAST("conv_rate" AS DOUBLE) AS "conversion_rate",
    CAST("conv_value" AS DOUBLE) AS "conversion_value",
    CAST("conv_value_per_cost" AS DOUBLE) AS "conversion_value_per_cost",
    CAST("cost_per_conv" AS DOUBLE) AS "cost_per_conversion"
FROM shopping_product_monthly) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_shopping_ads' AS table_name, 'item_id' AS column_name, CAST(count(*) FILTER (WHERE "item_id" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "item_id" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("month" AS DATE) AS "report_month",
    CAST("account" AS VARCHAR) AS "account",
    CAST("campaign_type" AS VARCHAR) AS "campaign_type",
    CAST("item_id" AS VARCHAR) AS "item_id",
    CAST("product_type_level1" AS VARCHAR) AS "product_type_level1",
    CAST("currency" AS VARCHAR) AS "currency",
    CAST("cost" AS DOUBLE) AS "cost",
    CAST("impressions" AS BIGINT) AS "impressions",
    CAST("ctr" AS DOUBLE) AS "ctr",
    CAST("avg_cpc" AS DOUBLE) AS "avg_cpc",
    CAST("conversions" AS DOUBLE) AS "conversions",
    CAST("conv_rate" AS DOUBLE) AS "conversion_rate",
    CAST("conv_value" AS DOUBLE) AS "conversion_value",
    CAST("conv_value_per_cost" AS DOUBLE) AS "conversion_value_per_cost",
    CAST("cost_per_conv" AS DOUBLE) AS "cost_per_conversion"
FROM shopping_product_monthly) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_web_traffic' AS table_name, 'source_medium' AS column_name, CAST(count(*) FILTER (WHERE "source_medium" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "source_medium" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("source_medium" AS VARCHAR) AS "source_medium",
    CAST("month_of_year" AS DATE) AS "report_month",
    CAST("users" AS BIGINT) AS "users",
    CAST("sessions" AS BIGINT) AS "sessions",
    CAST("revenue" AS DOUBLE) AS "revenue",
    CAST("transactions" AS BIGINT) AS "transactions",
    CAST("avg_order_value" AS DOUBLE) AS "avg_order_value",
    CAST("ecommerce_conversion_rate" AS DOUBLE) AS "ecommerce_conversion_rate",
    CAST("per_session_value" AS DOUBLE) AS "per_session_value"
FROM web_traffic_monthly) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_web_traffic' AS table_name, 'report_month' AS column_name, CAST(count(*) FILTER (WHERE "report_month" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "report_month" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("source_medium" AS VARCHAR) AS "source_medium",
    CAST("month_of_year" AS DATE) AS "report_month",
    CAST("users" AS BIGINT) AS "users",
    CAST("sessions" AS BIGINT) AS "sessions",
    CAST("revenue" AS DOUBLE) AS "revenue",
    CAST("transactions" AS BIGINT) AS "transactions",
    CAST("avg_order_value" AS DOUBLE) AS "avg_order_value",
    CAST("ecommerce_conversion_rate" AS DOUBLE) AS "ecommerce_conversion_rate",
    CAST("per_session_value" AS DOUBLE) AS "per_session_value"
FROM web_traffic_monthly) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_ad_spend' AS table_name, 'platform' AS column_name, CAST(count(*) FILTER (WHERE "platform" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "platform" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("platform" AS VARCHAR) AS "platform",
    CAST("date" AS DATE) AS "spend_date",
    CAST("spend" AS DOUBLE) AS "spend"
FROM ad_spend_daily) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_ad_spend' AS table_name, 'spend_date' AS column_name, CAST(count(*) FILTER (WHERE "spend_date" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "spend_date" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("platform" AS VARCHAR) AS "platform",
    CAST("date" AS DATE) AS "spend_date",
    CAST("spend" AS DOUBLE) AS "spend"
FROM ad_spend_daily) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_retail_sales' AS table_name, 'week_ending_date' AS column_name, CAST(count(*) FILTER (WHERE "week_ending_date" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "week_ending_date" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("week_ending_date" AS DATE) AS "week_ending_date",
    CAST("fiscal_week" AS VARCHAR) AS "fiscal_week",
    CAST("file_date" AS DATE) AS "file_date",
    CAST("upc" AS VARCHAR) AS "upc",
    CAST("retailer_item_number" AS VARCHAR) AS "retailer_item_number",
    CAST("item_description" AS VARCHAR) AS "item_description",
    CAST("retail_price" AS DOUBLE) AS "retail_price",
    CAST("total_sales_ty_units" AS DOUBLE) AS "total_sales_ty_units",
    CAST("total_sales_ly_units" AS DOUBLE) AS "total_sales_ly_units",
    CAST("total_sales_units_chg_pct" AS DOUBLE) AS "total_sales_units_chg_pct",
    CAST("total_sales_ty_dollars" AS DOUBLE) AS "total_sales_ty_dollars",
    CAST("total_sales_ly_dollars" AS DOUBLE) AS "total_sales_ly_dollars",
    CAST("total_sales_dollars_chg_pct" AS DOUBLE) AS "total_sales_dollars_chg_pct",
    CAST("comp_sales_ty_units" AS DOUBLE) AS "comp_sales_ty_units",
    CAST("comp_sales_ly_units" AS DOUBLE) AS "comp_sales_ly_units",
    CAST("comp_sales_units_chg_pct" AS DOUBLE) AS "comp_sales_units_chg_pct",
    CAST("comp_sales_ty_dollars" AS DOUBLE) AS "comp_sales_ty_dollars",
    CAST("comp_sales_ly_dollars" AS DOUBLE) AS "comp_sales_ly_dollars",
    CAST("comp_sales_dollars_chg_pct" AS DOUBLE) AS "comp_sales_dollars_chg_pct",
    CAST("noncomp_sales_ty_units" AS DOUBLE) AS "noncomp_sales_ty_units",
    CAST("noncomp_sales_ly_units" AS DOUBLE) AS "noncomp_sales_ly_units",
    CAST("noncomp_sales_units_chg_pct" AS DOUBLE) AS "noncomp_sales_units_chg_pct",
    CAST("noncomp_sales_ty_dollars" AS DOUBLE) AS "noncomp_sales_ty_dollars",
    CAST("noncomp_sales_ly_dollars" AS DOUBLE) AS "noncomp_sales_ly_dollars",
    CAST("noncomp_sales_dollars_chg_pct" AS DOUBLE) AS "noncomp_sales_dollars_chg_pct",
    CAST("dotcom_sales_ty_units" AS DOUBLE) AS "dotcom_sales_ty_units",
    CAST("dotcom_sales_ly_units" AS DOUBLE) AS "dotcom_sales_ly_units",
    CAST("dotcom_sales_units_chg_pct" AS DOUBLE) AS "dotcom_sales_units_chg_pct",
    CAST("dotcom_sales_ty_dollars" AS DOUBLE) AS "dotcom_sales_ty_dollars",
    CAST("dotcom_sales_ly_dollars" AS DOUBLE) AS "dotcom_sales_ly_dollars",
    CAST("dotcom_sales_dollars_chg_pct" AS DOUBLE) AS "dotcom_sales_dollars_chg_pct",
    CAST("total_eoh_ty_units" AS DOUBLE) AS "total_eoh_ty_units",
    CAST("total_eoh_ly_units" AS DOUBLE) AS "total_eoh_ly_units",
    CAST("dc_eoh_ty_units" AS DOUBLE) AS "dc_eoh_ty_units",
    CAST("dc_eoh_ly_units" AS DOUBLE) AS "dc_eoh_ly_units",
    CAST("store_eoh_ty_units" AS DOUBLE) AS "store_eoh_ty_units",
    CAST("store_eoh_ly_units" AS DOUBLE) AS "store_eoh_ly_units",
    CAST("store_in_stock_pct" AS DOUBLE) AS "store_in_stock_pct"
FROM retail_weekly) AS s
UNION ALL
SELECT 'not_null' AS test_name, 'stage_retail_sales' AS table_name, 'upc' AS column_name, CAST(count(*) FILTER (WHERE "upc" IS NULL) AS BIGINT) AS failures, CASE WHEN count(*) FILTER (WHERE "upc" IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT
    CAST("week_ending_date" AS DATE) AS "week_ending_date",
    CAST("fiscal_week" AS VARCHAR) AS "fiscal_week",
    CAST("file_date" AS DATE) AS "file_date",
    CAST("upc" AS VARCHAR) AS "upc",
    CAST("retailer_item_number" AS VARCHAR) AS "retailer_item_number",
    CAST("item_description" AS VARCHAR) AS "item_description",
    CAST("retail_price" AS DOUBLE) AS "retail_price",
    CAST("total_sales_ty_units" AS DOUBLE) AS "total_sales_ty_units",
    CAST("total_sales_ly_units" AS DOUBLE) AS "total_sales_ly_units",
    CAST("total_sales_units_chg_pct" AS DOUBLE) AS "total_sales_units_chg_pct",
    CAST("total_sales_ty_dollars" AS DOUBLE) AS "total_sales_ty_dollars",
    CAST("total_sales_ly_dollars" AS DOUBLE) AS "total_sales_ly_dollars",
    CAST("total_sales_dollars_chg_pct" AS DOUBLE) AS "total_sales_dollars_chg_pct",
    CAST("comp_sales_ty_units" AS DOUBLE) AS "comp_sales_ty_units",
    CAST("comp_sales_ly_units" AS DOUBLE) AS "comp_sales_ly_units",
    CAST("comp_sales_units_chg_pct" AS DOUBLE) AS "comp_sales_units_chg_pct",
    CAST("comp_sales_ty_dollars" AS DOUBLE) AS "comp_sales_ty_dollars",
    CAST("comp_sales_ly_dollars" AS DOUBLE) AS "comp_sales_ly_dollars",
    CAST("comp_sales_dollars_chg_pct" AS DOUBLE) AS "comp_sales_dollars_chg_pct",
    CAST("noncomp_sales_ty_units" AS DOUBLE) AS "noncomp_sales_ty_units",
    CAST("noncomp_sales_ly_units" AS DOUBLE) AS "noncomp_sales_ly_units",
    CAST("noncomp_sales_units_chg_pct" AS DOUBLE) AS "noncomp_sales_units_chg_pct",
    CAST("noncomp_sales_ty_dollars" AS DOUBLE) AS "noncomp_sales_ty_dollars",
    CAST("noncomp_sales_ly_dollars" AS DOUBLE) AS "noncomp_sales_ly_dollars",
    CAST("noncomp_sales_dollars_chg_pct" AS DOUBLE) AS "noncomp_sales_dollars_chg_pct",
    CAST("dotcom_sales_ty_units" AS DOUBLE) AS "dotcom_sales_ty_units",
    CAST("dotcom_sales_ly_units" AS DOUBLE) AS "dotcom_sales_ly_units",
    CAST("dotcom_sales_units_chg_pct" AS DOUBLE) AS "dotcom_sales_units_chg_pct",
    CAST("dotcom_sales_ty_dollars" AS DOUBLE) AS "dotcom_sales_ty_dollars",
    CAST("dotcom_sales_ly_dollars" AS DOUBLE) AS "dotcom_sales_ly_dollars",
    CAST("dotcom_sales_dollars_chg_pct" AS DOUBLE) AS "dotcom_sales_dollars_chg_pct",
    CAST("total_eoh_ty_units" AS DOUBLE) AS "total_eoh_ty_units",
    CAST("total_eoh_ly_units" AS DOUBLE) AS "total_eoh_ly_units",
    CAST("dc_eoh_ty_units" AS DOUBLE) AS "dc_eoh_ty_units",
    CAST("dc_eoh_ly_units" AS DOUBLE) AS "dc_eoh_ly_units",
    CAST("store_eoh_ty_units" AS DOUBLE) AS "store_eoh_ty_units",
    CAST("store_eoh_ly_units" AS DOUBLE) AS "store_eoh_ly_units",
    CAST("store_in_stock_pct" AS DOUBLE) AS "store_in_stock_pct"
FROM retail_weekly) AS s
