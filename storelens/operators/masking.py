"""Masking of personal and brand text, the same in every table, so that masked tables still join.

Every replacement is computed from the value alone. No table of codes has to be kept, joined or
protected, and a later export gets the same codes.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.quality import (
    DEFAULT_FORBIDDEN_TERMS,
    MASKED_COLUMNS,
    MASKED_PRODUCT_PREFIXES,
    masked_pattern,
)

EMAIL_COLUMN = "customer_email"
BRAND = "brand"


def masked_email(email: Column) -> Column:
    """64 hexadecimal digits, equal for addresses that differ only in case or outer spaces."""
    return F.sha2(F.lower(F.trim(email)), 256)


def masked_product(value: Column) -> Column:
    """``UNMAPPED-ITEM-`` and 40 digits: 128 bits of the value's hash, so no two values share a code."""
    digest = F.sha2(value, 256)
    halves = [F.lpad(F.conv(F.substring(digest, start, 16), 16, 10), 20, "0") for start in (1, 17)]
    return F.concat(F.lit("UNMAPPED-ITEM-"), *halves)


def without_terms(text: Column, terms: Sequence[str]) -> Column:
    """The text with every term, in any case, replaced by ``brand``."""
    if not terms:
        return text
    longest_first = sorted(terms, key=len, reverse=True)
    return F.regexp_replace(text, F.lit("(?iu)" + "|".join(re.escape(term) for term in longest_first)), F.lit(BRAND))


def masked_columns(
    table: DataFrame, product_columns: Sequence[str] = (), terms: Sequence[str] = DEFAULT_FORBIDDEN_TERMS
) -> dict[str, Column]:
    """The masked value of each text column of a table; NULL stays NULL.

    Addresses in ``customer_email`` and unmasked values in ``product_columns`` get codes; forbidden terms
    are replaced in all other text.
    """
    masked = {}
    for name in (field.name for field in table.schema if isinstance(field.dataType, T.StringType)):
        value = F.col(name)
        masked[name] = without_terms(value, terms)
        if name == EMAIL_COLUMN:
            masked[name] = F.when(value.contains("@"), masked_email(value)).otherwise(masked[name])
        elif name in product_columns:
            masked[name] = F.when(value.rlike(masked_pattern(MASKED_PRODUCT_PREFIXES)), value).otherwise(masked_product(value))
    return masked


def product_columns_of(table_name: str) -> Sequence[str]:
    """The columns of a raw table that may hold only masked product identifiers."""
    return MASKED_COLUMNS if table_name == "shop_order_lines" else ()


def masked_table(table: DataFrame, masked: Mapping[str, Column], differs: Observation) -> DataFrame:
    """The table with its masked columns. Once it is written, ``differs`` tells for each whether any value changed."""
    both = table.select("*", *[new.alias(f"masked_{name}") for name, new in masked.items()])
    observed = both.observe(differs, *[F.bool_or(F.col(name) != F.col(f"masked_{name}")).alias(name) for name in masked])
    return observed.select(*[F.col(f"masked_{name}").alias(name) if name in masked else name for name in table.columns])


def changed_values(table_name: str, table: DataFrame, masked: Mapping[str, Column]) -> DataFrame:
    """One row per column that masking changes: changed rows, distinct values before and after.

    Equal values are counted together before the shuffle, so a value that fills a column is one row per task.
    """
    changes = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("clear"), new.alias("masked"))
        for name, new in masked.items()
    ])
    values = table.select(F.inline(F.filter(changes, lambda c: c["clear"] != c["masked"])))
    counted = values.groupBy("column_name", "clear", "masked").agg(F.count(F.lit(1)).alias("rows"))
    return counted.groupBy("column_name").agg(
        F.sum("rows").alias("changed_rows"),
        F.count(F.lit(1)).alias("clear_values"),
        F.countDistinct("masked").alias("masked_values"),
    ).select(F.lit(table_name).alias("table_name"), "*")
