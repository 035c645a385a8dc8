"""Market-basket analysis: which products are bought together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_affinity(items: DataFrame) -> DataFrame:
    """Per two products that share a basket: baskets with each and both, support, confidences, lift.

    A basket is a known order with at least one known product. Baskets with the same
    products are counted first and then treated as one, so pairs are formed per
    different basket, not per order, and a popular combination costs a single row. A basket
    holds at most the whole catalogue, whatever its number of lines.
    """
    baskets = (
        items.where("order_id is not null and normalized_sku is not null")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("normalized_sku")).alias("products"))
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    # A product paired with itself gives the baskets that hold it.
    firsts = baskets.select("orders", "products", F.posexplode("products").alias("place", "product_a"))
    pairs = (
        firsts.select("orders", "product_a", F.explode(F.expr("slice(products, place + 1, size(products))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("orders").alias("orders_together"))
    )
    single = pairs.where("product_a = product_b")
    with_a = single.select("product_a", F.col("orders_together").alias("orders_a"))
    with_b = single.select("product_b", F.col("orders_together").alias("orders_b"))
    every = baskets.agg(F.sum("orders").cast("double").alias("baskets")).scalar()
    together = F.col("orders_together").cast("double")
    return (
        pairs.where("product_a <> product_b")
        .join(with_a, "product_a")
        .join(with_b, "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_a",
            "orders_b",
            "orders_together",
            (together / every).alias("support"),
            (together / F.col("orders_a")).alias("confidence_a_to_b"),
            (together / F.col("orders_b")).alias("confidence_b_to_a"),
            (together * every / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )
