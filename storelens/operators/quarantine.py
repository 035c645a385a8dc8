"""Parting order tables into publishable rows and rows that break a validation rule.

The rules judge one row at a time and agree with the raw-data checks of the same names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators import quality


def rules_of(table: str, df: DataFrame) -> dict[str, Column]:
    """The conditions that break each rule for a row of core orders or order lines."""
    column, first, last = quality.DEFAULT_DATE_RANGES[table]
    day = quality.as_date(df, column)
    rules = {
        "key_nulls": reduce(Column.__or__, [F.col(c).isNull() for c in quality.DEFAULT_KEY_COLUMNS[table]]),
        "date_range": ~day.between(F.lit(first).cast("date"), F.lit(last).cast("date")),
        "exclusions": F.col("order_source").isin(*quality.DEFAULT_EXCLUDED_SOURCES),
        "forbidden_terms": quality.mentions_any(df, quality.DEFAULT_FORBIDDEN_TERMS),
        "raw_emails": F.col("customer_email").contains("@"),
    }
    if table == "shop_order_lines":
        pattern = quality.masked_pattern(quality.MASKED_PRODUCT_PREFIXES)
        unmasked = [F.coalesce(~F.col(c).rlike(pattern), F.lit(False)) for c in quality.MASKED_COLUMNS]
        rules["masked_values"] = reduce(Column.__or__, unmasked)
    else:
        rules["state_sentinel"] = F.upper("state") == quality.DEFAULT_STATE_SENTINEL
    return rules


def with_reasons(table: str, df: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken rules in order, joined by ', '; empty for a good row.

    A NULL breaks no rule but that of the keys.
    """
    broken = [F.when(condition, F.lit(name)) for name, condition in sorted(rules_of(table, df).items())]
    return df.withColumn("reasons", F.concat_ws(", ", *broken))
