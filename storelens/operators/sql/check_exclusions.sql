-- check_exclusions: rows of excluded order sources or ids in core orders and lines.
SELECT 'exclusions' AS check_id, 'shop_orders_core' AS table_name, 'order_source' AS subject, CAST(count(*) FILTER (WHERE order_source IN ('draft_order', '5550101', '5550202')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE order_source IN ('draft_order', '5550101', '5550202')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'exclusions' AS check_id, 'shop_order_lines' AS table_name, 'order_source' AS subject, CAST(count(*) FILTER (WHERE order_source IN ('draft_order', '5550101', '5550202')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE order_source IN ('draft_order', '5550101', '5550202')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'exclusions' AS check_id, 'shop_orders_core' AS table_name, 'order_id' AS subject, CAST(count(*) FILTER (WHERE false) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE false) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'exclusions' AS check_id, 'shop_order_lines' AS table_name, 'order_id' AS subject, CAST(count(*) FILTER (WHERE false) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE false) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
