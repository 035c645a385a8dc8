-- search_performance: paid search per month and keyword category with CPM and ratios.
WITH a AS (
    SELECT "month" AS report_month, keyword_category,
           CAST(sum(CAST(cost AS DECIMAL(38,6))) AS DOUBLE) AS cost, CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(CAST(conversions AS DECIMAL(38,6))) AS DOUBLE) AS conversions, CAST(sum(CAST(conv_value AS DECIMAL(38,6))) AS DOUBLE) AS conversion_value
    FROM search_keyword_monthly GROUP BY "month", keyword_category
)
SELECT md5(concat_ws('-', coalesce(CAST(report_month AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(keyword_category AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS google_search_monthly_key, report_month, keyword_category,
       cost, impressions, cost / nullif(CAST(impressions AS DOUBLE), 0) * 1000 AS cpm, conversions,
       conversion_value, CAST(round(CAST(CAST(CAST(conversion_value AS DOUBLE) / nullif(CAST(cost AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS conversion_value_per_cost,
       CAST(round(CAST(CAST(CAST(cost AS DOUBLE) / nullif(CAST(conversions AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS cost_per_conversion
FROM a
