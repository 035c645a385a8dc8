-- product_affinity: baskets with each of two products and with both, support, confidences and lift.
WITH bought AS (
    SELECT DISTINCT order_id, normalized_sku AS product FROM shop_order_lines
    WHERE order_id IS NOT NULL AND normalized_sku IS NOT NULL
),
popular AS (SELECT product, count(*) AS orders FROM bought GROUP BY product),
every AS (SELECT count(DISTINCT order_id) AS baskets FROM bought),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product < b.product
    GROUP BY 1, 2
)
SELECT product_a, product_b, a.orders AS orders_a, b.orders AS orders_b, orders_together,
       orders_together / baskets AS support,
       orders_together / a.orders AS confidence_a_to_b,
       orders_together / b.orders AS confidence_b_to_a,
       orders_together * baskets / (a.orders * b.orders) AS lift
FROM pairs JOIN popular a ON a.product = product_a JOIN popular b ON b.product = product_b CROSS JOIN every
