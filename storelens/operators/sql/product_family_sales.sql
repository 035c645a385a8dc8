-- product_family_sales: monthly lines, units, orders and revenue per product family.
WITH a AS (
    SELECT CAST(date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS report_month, product_family,
           CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
           CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(CAST(revenue AS DECIMAL(38,6))) AS DOUBLE) AS revenue
    FROM shop_order_lines GROUP BY 1, 2
)
SELECT report_month, product_family, line_count, order_count, units, revenue,
       CAST(round(CAST(CAST(CAST(revenue AS DOUBLE) / nullif(CAST(order_count AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS revenue_per_order,
       CAST(round(CAST(CAST(CAST(revenue AS DOUBLE) / nullif(CAST(units AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS revenue_per_unit
FROM a
