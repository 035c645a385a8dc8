-- stage_social_campaigns: every column of social_campaign_daily cast to its declared type, renamed.
SELECT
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
FROM social_campaign_daily
