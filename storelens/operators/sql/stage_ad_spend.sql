-- stage_ad_spend: every column of ad_spend_daily cast to its declared type, renamed.
SELECT
    CAST("platform" AS VARCHAR) AS "platform",
    CAST("date" AS DATE) AS "spend_date",
    CAST("spend" AS DOUBLE) AS "spend"
FROM ad_spend_daily
