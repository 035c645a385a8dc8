-- product_dimension: per product code, the minimum of each attribute over its lookup rows.
SELECT anonymized_product_code,
       min(anonymized_base_product_id) AS anonymized_base_product_id,
       min(anonymized_variant_id) AS anonymized_variant_id,
       min(anonymized_sku) AS anonymized_sku,
       min(anonymized_product_name) AS anonymized_product_name,
       min(product_family) AS product_family,
       min(product_form) AS product_form,
       CAST(min(pack_size_months) AS BIGINT) AS pack_size_months,
       bool_and(is_bundle) AS is_bundle,
       bool_and(active) AS active
FROM product_map
GROUP BY anonymized_product_code
