-- check_core_subset_size: core orders number at most all orders.
SELECT 'core_subset' AS check_id, 'shop_orders_core' AS table_name, 'rows' AS subject,
       CAST(c.n AS VARCHAR) AS observed, '<= ' || CAST(a.n AS VARCHAR) AS expected,
       CASE WHEN c.n <= a.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS n FROM shop_orders_core) AS c, (SELECT count(*) AS n FROM shop_orders) AS a
