-- check_lookup_orphans: distinct normalized product names unknown to the lookup.
SELECT 'lookup_orphans' AS check_id, 'shop_order_lines' AS table_name, 'normalized_product_name' AS subject,
       CAST(count(DISTINCT l.normalized_product_name) AS VARCHAR) AS observed, '0' AS expected,
       CASE WHEN count(DISTINCT l.normalized_product_name) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM shop_order_lines AS l
WHERE l.normalized_product_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_map AS p WHERE p.anonymized_product_name = l.normalized_product_name)
