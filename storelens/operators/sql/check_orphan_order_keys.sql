-- check_orphan_order_keys: distinct line order ids missing from all orders.
SELECT 'orphan_orders' AS check_id, 'shop_order_lines' AS table_name, 'order_id' AS subject,
       CAST(count(DISTINCT l.order_id) AS VARCHAR) AS observed, '0' AS expected,
       CASE WHEN count(DISTINCT l.order_id) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM shop_order_lines AS l
WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders AS o WHERE o.order_id = l.order_id)
