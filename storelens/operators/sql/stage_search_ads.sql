-- stage_search_ads: every column of search_keyword_monthly cast to its declared type, renamed.
SELECT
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
FROM search_keyword_monthly
