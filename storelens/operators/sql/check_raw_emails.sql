-- check_raw_emails: customer emails containing '@'.
SELECT 'raw_emails' AS check_id, 'shop_orders' AS table_name, 'customer_email' AS subject, CAST(count(*) FILTER (WHERE customer_email LIKE '%@%') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE customer_email LIKE '%@%') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
UNION ALL
SELECT 'raw_emails' AS check_id, 'shop_orders_core' AS table_name, 'customer_email' AS subject, CAST(count(*) FILTER (WHERE customer_email LIKE '%@%') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE customer_email LIKE '%@%') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
UNION ALL
SELECT 'raw_emails' AS check_id, 'shop_order_lines' AS table_name, 'customer_email' AS subject, CAST(count(*) FILTER (WHERE customer_email LIKE '%@%') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE customer_email LIKE '%@%') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
