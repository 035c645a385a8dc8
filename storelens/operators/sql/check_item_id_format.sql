-- check_item_id_format: shopping item ids that are not masked identifiers.
SELECT 'item_id_format' AS check_id, 'shopping_product_monthly' AS table_name, 'item_id' AS subject, CAST(count(*) FILTER (WHERE item_id IS NOT NULL AND NOT regexp_full_match(item_id, '(PRODUCT_ID|VARIANT_ID|SKU|UNMAPPED-ITEM)-[0-9]+')) AS VARCHAR) AS observed, '0' AS expected, CASE WHEN coalesce(count(*) FILTER (WHERE item_id IS NOT NULL AND NOT regexp_full_match(item_id, '(PRODUCT_ID|VARIANT_ID|SKU|UNMAPPED-ITEM)-[0-9]+')) = 0, false) THEN 'PASS' ELSE 'FAIL' END AS status FROM shopping_product_monthly
