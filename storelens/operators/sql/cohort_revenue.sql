-- cohort_revenue: revenue and cumulative revenue per cohort customer by cohort month and month offset.
WITH m AS (
    SELECT customer_id, CAST(date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS order_month, sum(CAST(revenue AS DECIMAL(38,6))) AS revenue
    FROM shop_orders_core
    WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY 1, 2
),
o AS (
    SELECT customer_id, revenue, order_month, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM m
),
c AS (
    SELECT cohort_month,
           CAST((year(order_month) - year(cohort_month)) * 12 + (month(order_month) - month(cohort_month)) AS BIGINT)
               AS months_since_first_order,
           CAST(count(*) AS BIGINT) AS active_customers, sum(revenue) AS revenue
    FROM o GROUP BY 1, 2
),
w AS (
    SELECT *, max(CASE WHEN months_since_first_order = 0 THEN active_customers END)
                  OVER (PARTITION BY cohort_month) AS cohort_size,
              sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since_first_order
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM c
)
SELECT md5(concat_ws('-', coalesce(CAST(cohort_month AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(months_since_first_order AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS cohort_revenue_key, cohort_month,
       months_since_first_order, cohort_size, active_customers, CAST(revenue AS DOUBLE) AS revenue,
       CAST(round(CAST(CAST(CAST(CAST(running AS DOUBLE) AS DOUBLE) / nullif(CAST(cohort_size AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS cumulative_revenue_per_customer
FROM w
