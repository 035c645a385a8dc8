-- check_bundle_flag_agreement: line/lookup pairs of one product name whose bundle flags differ.
SELECT 'bundle_agreement' AS check_id, 'shop_order_lines' AS table_name, 'is_bundle' AS subject,
       CAST(count(*) AS VARCHAR) AS observed, '0' AS expected,
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM shop_order_lines AS l JOIN product_map AS p ON l.normalized_product_name = p.anonymized_product_name
WHERE l.is_bundle IS NOT NULL AND p.is_bundle IS NOT NULL AND l.is_bundle <> p.is_bundle
