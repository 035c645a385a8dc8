-- check_category_domain: families only in the lines fail, only in the lookup inform.
WITH l AS (SELECT DISTINCT product_family AS v FROM shop_order_lines),
k AS (SELECT DISTINCT product_family AS v FROM product_map),
lo AS (SELECT v FROM l WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.v IS NOT DISTINCT FROM l.v)),
ko AS (SELECT v FROM k WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.v IS NOT DISTINCT FROM k.v))
SELECT 'family_domain' AS check_id, 'shop_order_lines' AS table_name, v AS subject, 'lines_only' AS observed,
       'both' AS expected, 'FAIL' AS status FROM lo
UNION ALL SELECT 'family_domain', 'shop_order_lines', v, 'lookup_only', 'both', 'INFO' FROM ko
UNION ALL SELECT 'family_domain', 'shop_order_lines', '*', CAST(count(*) AS VARCHAR), '0',
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END FROM lo
