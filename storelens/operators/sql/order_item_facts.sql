-- order_item_facts: staged lines with a line key, without normalized and mapping-detail columns.
SELECT md5(concat_ws('-', coalesce(CAST(order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(base_product_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(variant_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS order_item_key,
       order_id, order_timestamp, transaction_id, order_source, order_status, fulfillment_status,
       customer_email_hash, base_product_id, variant_id, sku, product_name, quantity, revenue,
       pre_tax_price, tax, shipping, discount, amount_refunded, quantity_refunded, product_family,
       product_form, pack_size_months, is_bundle, product_mapping_status
FROM (SELECT
    CAST("timestamp" AS TIMESTAMPTZ) AS "order_timestamp",
    CAST("order_id" AS VARCHAR) AS "order_id",
    CAST("transaction_id" AS VARCHAR) AS "transaction_id",
    CAST("order_source" AS VARCHAR) AS "order_source",
    CAST("status" AS VARCHAR) AS "order_status",
    CAST("fulfillment_status" AS VARCHAR) AS "fulfillment_status",
    CAST("customer_email" AS VARCHAR) AS "customer_email_hash",
    CAST("base_product_id" AS VARCHAR) AS "base_product_id",
    CAST("variant_id" AS VARCHAR) AS "variant_id",
    CAST("sku" AS VARCHAR) AS "sku",
    CAST("product" AS VARCHAR) AS "product_name",
    CAST("quantity" AS BIGINT) AS "quantity",
    CAST("revenue" AS DOUBLE) AS "revenue",
    CAST("pre_tax_price" AS DOUBLE) AS "pre_tax_price",
    CAST("tax" AS DOUBLE) AS "tax",
    CAST("shipping" AS DOUBLE) AS "shipping",
    CAST("discount" AS DOUBLE) AS "discount",
    CAST("amount_refunded" AS DOUBLE) AS "amount_refunded",
    CAST("quantity_refunded" AS BIGINT) AS "quantity_refunded",
    CAST("normalized_base_product_id" AS VARCHAR) AS "normalized_base_product_id",
    CAST("normalized_variant_id" AS VARCHAR) AS "normalized_variant_id",
    CAST("normalized_sku" AS VARCHAR) AS "normalized_sku",
    CAST("normalized_product_name" AS VARCHAR) AS "normalized_product_name",
    CAST("product_family" AS VARCHAR) AS "product_family",
    CAST("product_form" AS VARCHAR) AS "product_form",
    CAST("pack_size_months" AS BIGINT) AS "pack_size_months",
    CAST("is_bundle" AS BOOLEAN) AS "is_bundle",
    CAST("product_mapping_status" AS VARCHAR) AS "product_mapping_status",
    CAST("mapping_key_used" AS VARCHAR) AS "mapping_key_used",
    CAST("mapping_notes" AS VARCHAR) AS "mapping_notes"
FROM shop_order_lines) AS li
