"""The product lookup loads with its declared types from CSV or Parquet."""

from __future__ import annotations

import os
from storelens.sources.files import PRODUCT_LOOKUP_TYPES, read_lookup


def test_lookup_csv_empty_fields_are_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lookup.csv")
    with open(path, "w") as fh:  # made-up lookup rows
        fh.write("mapping_key_type,mapping_key_value,anonymized_product_code,anonymized_base_product_id,"
                 "anonymized_variant_id,anonymized_sku,anonymized_product_name,product_family,product_form,"
                 "pack_size_months,is_bundle,active\n")
        fh.write("sku,K-1,PRODUCT-001,,VARIANT_ID-001,SKU-001,Product-001,skin_serum,jar,,false,true\n")
        fh.write("base_product_id,0042,PRODUCT-002,PRODUCT_ID-002,,SKU-002,Product-002,bundle,box,12,true,true\n")
    rows = read_lookup(spark, path, PRODUCT_LOOKUP_TYPES).collect()
    assert rows[0].anonymized_base_product_id is None and rows[0].pack_size_months is None
    assert rows[1].mapping_key_value == "0042" and rows[1].pack_size_months == 12 and rows[1].is_bundle is True
