-- monthly_ad_performance: cost, impressions, conversions and value per platform and month.
SELECT * FROM (
    SELECT platform, report_month, CAST(sum(CAST(cost AS DECIMAL(38,6))) AS DOUBLE) AS cost, CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(CAST(conversions AS DECIMAL(38,6))) AS DOUBLE) AS conversions, CAST(sum(CAST(conversion_value AS DECIMAL(38,6))) AS DOUBLE) AS conversion_value
    FROM (
        SELECT 'facebook' AS platform, CAST(date_trunc('month', report_date) AS DATE) AS report_month, amount_spent_usd AS cost,
               impressions, CAST(website_purchases AS DOUBLE) AS conversions,
               website_purchases_conversion_value AS conversion_value
        FROM (SELECT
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
        SELECT 'google_ads_search', report_month, cost, impressions, conversions, conversion_value
        FROM (SELECT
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
FROM search_keyword_monthly) AS g
        UNION ALL
        SELECT 'google_ads_shopping', report_month, cost, impressions, conversions, conversion_value
        FROM (SELECT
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
FROM shopping_product_monthly) AS h
    ) AS u
    GROUP BY platform, report_month
) AS m
