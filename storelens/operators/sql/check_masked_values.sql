-- check_masked_values: non-NULL product values that are not masked identifiers.
SELECT 'masked_values' AS check_id, 'shop_order_lines' AS table_name, 'sku' AS subject, CAST(count(*) FILTER (WHERE sku IS NOT NULL AND NOT regexp_full_match(sku, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE sku IS NOT NULL AND NOT regexp_full_match(sku, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'masked_values' AS check_id, 'shop_order_lines' AS table_name, 'product' AS subject, CAST(count(*) FILTER (WHERE product IS NOT NULL AND NOT regexp_full_match(product, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE product IS NOT NULL AND NOT regexp_full_match(product, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'masked_values' AS check_id, 'shop_order_lines' AS table_name, 'normalized_sku' AS subject, CAST(count(*) FILTER (WHERE normalized_sku IS NOT NULL AND NOT regexp_full_match(normalized_sku, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE normalized_sku IS NOT NULL AND NOT regexp_full_match(normalized_sku, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
UNION ALL
SELECT 'masked_values' AS check_id, 'shop_order_lines' AS table_name, 'normalized_product_name' AS subject, CAST(count(*) FILTER (WHERE normalized_product_name IS NOT NULL AND NOT regexp_full_match(normalized_product_name, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE normalized_product_name IS NOT NULL AND NOT regexp_full_match(normalized_product_name, '(SKU|PRODUCT|Product|VARIANT|PRODUCT_ID|VARIANT_ID|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shop_order_lines
