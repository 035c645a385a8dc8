-- load_product_lookup: the product lookup with its declared column types.
SELECT CAST(nullif(CAST(mapping_key_type AS VARCHAR), '') AS VARCHAR) AS mapping_key_type,
       CAST(nullif(CAST(mapping_key_value AS VARCHAR), '') AS VARCHAR) AS mapping_key_value,
       CAST(nullif(CAST(anonymized_product_code AS VARCHAR), '') AS VARCHAR) AS anonymized_product_code,
       CAST(nullif(CAST(anonymized_base_product_id AS VARCHAR), '') AS VARCHAR) AS anonymized_base_product_id,
       CAST(nullif(CAST(anonymized_variant_id AS VARCHAR), '') AS VARCHAR) AS anonymized_variant_id,
       CAST(nullif(CAST(anonymized_sku AS VARCHAR), '') AS VARCHAR) AS anonymized_sku,
       CAST(nullif(CAST(anonymized_product_name AS VARCHAR), '') AS VARCHAR) AS anonymized_product_name,
       CAST(nullif(CAST(product_family AS VARCHAR), '') AS VARCHAR) AS product_family,
       CAST(nullif(CAST(product_form AS VARCHAR), '') AS VARCHAR) AS product_form,
       CAST(nullif(CAST(pack_size_months AS VARCHAR), '') AS BIGINT) AS pack_size_months,
       CAST(nullif(CAST(is_bundle AS VARCHAR), '') AS BOOLEAN) AS is_bundle,
       CAST(nullif(CAST(active AS VARCHAR), '') AS BOOLEAN) AS active
FROM product_map
