"""The anonymization job: raw exports published without addresses, clear product values or the brand name."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storelens.operators import masking, quality
from storelens.sources import storage
from storelens.sources.raw import scan_source
from storelens.sources.schemas import RAW_TABLES


def anonymize_exports(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    terms: Sequence[str] = quality.DEFAULT_FORBIDDEN_TERMS,
) -> DataFrame:
    """Write every raw table masked, with all rows and columns, and report what changed per column.

    Tables go to ``<target>/<table>``, each as a new version that replaces the earlier one whole; by default the
    target is below ``spark.checkpoint.dir``. The written tables are then checked for addresses, unmasked products
    and forbidden terms; the job fails if any is left.
    """
    target = target if target is not None else storage.scoped_dir(spark, "anonymized", source_dir)
    written, changes = {}, []
    for name in RAW_TABLES:
        table = scan_source(spark, source_dir, name)
        masked = masking.masked_columns(table, masking.product_columns_of(name), terms)
        differs = Observation()
        storage.replace_table(masking.masked_table(table, masked, differs), os.path.join(target, name))
        written[name] = storage.read_table(spark, os.path.join(target, name), table.schema)
        # Only columns in which the write met a changed value are read again; without any, the table is not.
        changed = {column: masked[column] for column, found in differs.get.items() if found}
        changes.append(masking.changed_values(name, table.where(F.lit(bool(changed))), changed or masked))
    _require_masked(written, terms)
    return quality.union_all(changes)


def _require_masked(tables: dict[str, DataFrame], terms: Sequence[str]) -> None:
    with_emails = {name: table for name, table in tables.items() if masking.EMAIL_COLUMN in table.columns}
    results = quality.union_all([
        quality.check_raw_emails(with_emails),
        quality.check_masked_values(tables["shop_order_lines"]),
        quality.scan_forbidden_terms(tables, terms),
    ])
    left = results.where(F.col("status") != "PASS").select("check_id", "table_name", "subject", "observed").collect()
    if left:
        raise ValueError(f"clear text is left in the written tables: {[tuple(row) for row in left]}")
