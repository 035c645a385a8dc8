-- stage_social_adsets: every column of social_adset_monthly cast to its declared type, renamed.
SELECT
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
FROM social_adset_monthly
