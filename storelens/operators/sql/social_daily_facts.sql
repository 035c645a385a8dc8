-- social_daily_facts: unified daily social rows with a (day, campaign, grain) key.
WITH u AS (SELECT report_date_start, report_date_end, campaign_name, ad_set_budget, ad_set_budget_type,
       amount_spent_usd, campaign_delivery, reach, impressions, frequency, website_purchases,
       website_purchases_conversion_value, website_purchase_roas, link_clicks, cost_per_purchase_usd,
       cpm_usd, 'campaign' AS source_granularity
FROM (SELECT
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
FROM social_campaign_daily) AS c
UNION ALL
SELECT report_date_start, report_date_end, 'account_level_aggregate', CAST(NULL AS DOUBLE),
       CAST(NULL AS VARCHAR), amount_spent_usd, CAST(NULL AS VARCHAR), reach, impressions, frequency,
       website_purchases, website_purchases_conversion_value, website_purchase_roas, link_clicks,
       cost_per_purchase_usd, CAST(NULL AS DOUBLE), 'account'
FROM (SELECT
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
FROM social_account_daily) AS a)
SELECT md5(concat_ws('-', coalesce(CAST(report_date_start AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(campaign_name AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(source_granularity AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS facebook_ads_daily_key,
       report_date_start, report_date_end, campaign_name, source_granularity, ad_set_budget,
       ad_set_budget_type, amount_spent_usd, campaign_delivery, reach, impressions, frequency,
       website_purchases, website_purchases_conversion_value, website_purchase_roas, link_clicks,
       cost_per_purchase_usd, cpm_usd
FROM u
