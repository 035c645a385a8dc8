-- check_bundle_implication: bundle-family lines not flagged as bundles.
SELECT 'bundle_implication' AS check_id, 'shop_order_lines' AS table_name, 'is_bundle' AS subject, CAST(count(*) FILTER (WHERE product_family = 'bundle' AND NOT coalesce(is_bundle, false)) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE product_family = 'bundle' AND NOT coalesce(is_bundle, false)) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
