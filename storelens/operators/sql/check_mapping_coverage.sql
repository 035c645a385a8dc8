-- check_mapping_coverage: mapped lines equal all lines; none unmapped or awaiting review.
WITH c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE product_mapping_status = 'mapped') AS mapped,
           count(*) FILTER (WHERE product_mapping_status = 'unmapped') AS unmapped,
           count(*) FILTER (WHERE product_mapping_status = 'review_required') AS review
    FROM shop_order_lines
)
SELECT 'mapping_coverage' AS check_id, 'shop_order_lines' AS table_name, 'mapped' AS subject,
       CAST(mapped AS VARCHAR) AS observed, CAST(total AS VARCHAR) AS expected,
       CASE WHEN mapped = total THEN 'PASS' ELSE 'FAIL' END AS status FROM c
UNION ALL SELECT 'mapping_coverage', 'shop_order_lines', 'unmapped', CAST(unmapped AS VARCHAR), '0',
       CASE WHEN unmapped = 0 THEN 'PASS' ELSE 'FAIL' END FROM c
UNION ALL SELECT 'mapping_coverage', 'shop_order_lines', 'review_required', CAST(review AS VARCHAR), '0',
       CASE WHEN review = 0 THEN 'PASS' ELSE 'FAIL' END FROM c
