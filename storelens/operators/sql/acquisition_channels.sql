-- acquisition_channels: customers, repeat customers, orders and revenue by the channel of the first order.
WITH placed AS (
    SELECT customer_id, order_id, revenue, "timestamp" AS placed_at, nullif(lower(trim(channel, ' ')), '') AS channel
    FROM shop_orders_core WHERE customer_id IS NOT NULL
),
starts AS (SELECT customer_id, min(placed_at) AS first_at FROM placed GROUP BY customer_id),
won AS (
    SELECT customer_id, min(channel) AS channel
    FROM placed JOIN starts USING (customer_id) WHERE placed_at IS NOT DISTINCT FROM first_at GROUP BY customer_id
),
totals AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum(CAST(revenue AS DECIMAL(38,6))) AS revenue
    FROM placed GROUP BY customer_id
)
SELECT channel, count(*) AS customers, count(*) FILTER (WHERE orders > 1) AS repeat_customers,
       CAST(sum(orders) AS BIGINT) AS total_orders, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE orders > 1) / count(*) AS repeat_share,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS revenue_per_customer
FROM won JOIN totals USING (customer_id) GROUP BY channel
