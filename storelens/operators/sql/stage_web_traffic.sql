-- stage_web_traffic: every column of web_traffic_monthly cast to its declared type, renamed.
SELECT
    CAST("source_medium" AS VARCHAR) AS "source_medium",
    CAST("month_of_year" AS DATE) AS "report_month",
    CAST("users" AS BIGINT) AS "users",
    CAST("sessions" AS BIGINT) AS "sessions",
    CAST("revenue" AS DOUBLE) AS "revenue",
    CAST("transactions" AS BIGINT) AS "transactions",
    CAST("avg_order_value" AS DOUBLE) AS "avg_order_value",
    CAST("ecommerce_conversion_rate" AS DOUBLE) AS "ecommerce_conversion_rate",
    CAST("per_session_value" AS DOUBLE) AS "per_session_value"
FROM web_traffic_monthly
