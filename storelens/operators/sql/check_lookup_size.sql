-- check_lookup_size: lookup row count and distinct product codes.
SELECT 'lookup_size' AS check_id, 'product_map' AS table_name, 'rows' AS subject,
       CAST(count(*) AS VARCHAR) AS observed, '75' AS expected,
       CASE WHEN count(*) = 75 THEN 'PASS' ELSE 'FAIL' END AS status FROM product_map
UNION ALL
SELECT 'lookup_size', 'product_map', 'distinct_products', CAST(count(DISTINCT anonymized_product_code) AS VARCHAR),
       '42', CASE WHEN count(DISTINCT anonymized_product_code) = 42 THEN 'PASS' ELSE 'FAIL' END FROM product_map
