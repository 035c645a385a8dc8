-- audience_performance: social results per audience type and report date.
WITH a AS (
    SELECT audience_type, "date" AS report_date,
           CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(CAST(amount_spent_usd AS DECIMAL(38,6))) AS DOUBLE) AS amount_spent_usd,
           CAST(sum(website_purchases) AS BIGINT) AS website_purchases,
           CAST(sum(CAST(website_purchases_conversion_value AS DECIMAL(38,6))) AS DOUBLE) AS website_purchases_conversion_value
    FROM social_adset_monthly GROUP BY audience_type, "date"
)
SELECT md5(concat_ws('-', coalesce(CAST(audience_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(report_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fb_monthly_audience_key, audience_type,
       CAST(date_trunc('month', report_date) AS DATE) AS report_month, impressions, amount_spent_usd, website_purchases,
       website_purchases_conversion_value,
       CAST(round(CAST(CAST(CAST(website_purchases_conversion_value AS DOUBLE) / nullif(CAST(amount_spent_usd AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS platform_roas,
       CAST(round(CAST(CAST(CAST(amount_spent_usd AS DOUBLE) / nullif(CAST(website_purchases AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS cost_per_purchase
FROM a
