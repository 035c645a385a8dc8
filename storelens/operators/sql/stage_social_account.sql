-- stage_social_account: every column of social_account_daily cast to its declared type, renamed.
SELECT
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
FROM social_account_daily
