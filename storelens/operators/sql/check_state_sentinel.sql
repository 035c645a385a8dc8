-- check_state_sentinel: states equal to the placeholder code, ignoring case.
SELECT 'state_sentinel' AS check_id, 'shop_orders' AS table_name, 'state' AS subject, CAST(count(*) FILTER (WHERE upper(state) = 'QQX') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE upper(state) = 'QQX') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders
UNION ALL
SELECT 'state_sentinel' AS check_id, 'shop_orders_core' AS table_name, 'state' AS subject, CAST(count(*) FILTER (WHERE upper(state) = 'QQX') AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE upper(state) = 'QQX') = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_orders_core
