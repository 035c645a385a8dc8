"""Product and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRODUCT_ATTRIBUTES = (
    "anonymized_base_product_id",
    "anonymized_variant_id",
    "anonymized_sku",
    "anonymized_product_name",
    "product_family",
    "product_form",
    "pack_size_months",
    "is_bundle",
    "active",
)


def product_dimension(lookup: DataFrame) -> DataFrame:
    """One row per product code, each attribute the minimum over the code's lookup rows.

    Minima are taken column by column, so a row may combine values of
    different lookup rows; this is the intended, documented behaviour.
    """
    return lookup.groupBy("anonymized_product_code").agg(
        *[F.min(c).alias(c) for c in PRODUCT_ATTRIBUTES]
    )


def calendar(days: DataFrame, day_col: str = "date_day") -> DataFrame:
    """Calendar attributes of each date of a frame of days.

    ``day_of_week_num`` counts from 1 for Sunday; names are English.
    """
    d = F.col(day_col)
    return days.select(
        d.alias("date_day"),
        F.dayofweek(d).alias("day_of_week_num"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.trunc(d, "month").alias("month_start"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
    )


def date_spine(bounds: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """One row per day from ``start`` (inclusive) to ``end`` (exclusive) of each bounds row.

    The bounds usually come from an aggregate over the data, so the spine grows
    with the period covered, not with the number of rows.
    """
    days = F.sequence(F.col(start_col), F.date_sub(F.col(end_col), 1))
    return bounds.where(F.col(start_col) < F.col(end_col)).select(F.explode(days).alias("date_day"))


def calendar_between(spark: SparkSession, start: str = "2019-01-01", end: str = "2021-01-01") -> DataFrame:
    """Calendar of the days from ``start`` (inclusive) to ``end`` (exclusive); the defaults cover 2019-2020."""
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("start"), F.lit(end).cast("date").alias("end"))
    return calendar(date_spine(bounds))
