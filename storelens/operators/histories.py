"""What follows what in each customer's order history: states over time, and channels that bring customers back.

A shared account may hold a large share of all orders. Neighbouring orders are therefore looked
up within the calendar months of a customer; only one value per month crosses from one month to
another, so no task has to sort a whole history.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import utc_month
from storelens.operators.quality import DEFAULT_STATE_SENTINEL


def _beside(rows: DataFrame, value: Column, later: bool) -> DataFrame:
    """Add ``beside``: the value of the customer's next (``later``) or previous row by ``at``, NULL if there is none.

    ``rows`` has ``customer_id`` and ``at``, unique together; ``value`` is never NULL.
    """
    rows = rows.withColumns({"_month": utc_month("at"), "_value": value})
    key = ["customer_id", "_month"]
    step, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    edges = rows.groupBy(*key).agg(edge("_value", "at").alias("_edge"))
    across = edges.select(*key, step("_edge").over(Window.partitionBy("customer_id").orderBy("_month")).alias("_across"))
    within = step("_value").over(Window.partitionBy(*key).orderBy("at"))
    return rows.withColumn("_within", within).join(across, key).withColumn("beside", F.coalesce("_within", "_across")).drop(
        "_month", "_value", "_within", "_across"
    )


def customer_state_history(orders: DataFrame, sentinel: str = DEFAULT_STATE_SENTINEL) -> DataFrame:
    """The state each customer ordered from, by period.

    A period lasts from the first order of a run of orders from one state to the first order from
    another, which it excludes; the last one is open. Blank states and the placeholder ``sentinel`` are no
    state. Of several states at one time, the smallest counts.
    """
    state = F.upper(F.trim("state"))
    times = (
        orders.select("customer_id", F.col("order_timestamp").alias("at"), state.alias("state"))
        .where("customer_id is not null and at is not null")
        .where(~F.col("state").isin("", sentinel.upper()))
        .groupBy("customer_id", "at")
        .agg(F.min("state").alias("state"))
    )
    changes = _beside(times, F.col("state"), later=False).where(~F.col("state").eqNullSafe(F.col("beside"))).drop("beside")
    return _beside(changes, F.col("at"), later=True).select(
        "customer_id",
        "state",
        F.col("at").alias("valid_from"),
        F.col("beside").alias("valid_to"),
        F.col("beside").isNull().alias("is_current"),
    )


def channel_steps(orders: DataFrame) -> DataFrame:
    """How many orders through each ``channel`` are followed by one through ``next_channel``; ``last`` marks those without.

    All rows of a customer at one time are one order, through the smallest of their channels.
    """
    channel = F.lower(F.trim("channel"))
    single = (
        orders.select("customer_id", F.col("order_timestamp").alias("at"), F.when(channel != "", channel).alias("channel"))
        .where("customer_id is not null and at is not null")
        .groupBy("customer_id", "at")
        .agg(F.min("channel").alias("channel"))
    )
    followed = _beside(single, F.struct("channel"), later=True)
    return followed.groupBy("channel", F.col("beside.channel").alias("next_channel"), F.col("beside").isNull().alias("last")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def channel_return_value(orders: DataFrame) -> DataFrame:
    """Expected further orders of a customer after an order through each channel.

    Channels are the states of a Markov chain that ends when a customer does not return: what an order
    is worth is the chance of each next channel times one plus the worth of that. Spark counts the steps;
    the equations, one per channel, are solved from these counts.
    """
    steps = channel_steps(orders).toPandas().astype({"channel": object, "next_channel": object})
    channels = sorted({c for c in steps["channel"]}, key=lambda c: (c is not None, c or ""))
    place = {c: k for k, c in enumerate(channels)}
    chance, orders_of = np.zeros((len(channels), len(channels))), np.zeros(len(channels))
    for step in steps.itertuples():
        orders_of[place[step.channel]] += step.orders
        if not step.last:
            chance[place[step.channel], place[step.next_channel]] += step.orders
    chance /= orders_of[:, None]
    returning = chance.sum(axis=1)
    further = np.linalg.solve(np.eye(len(channels)) - chance, returning)
    rows = [(c, int(n), float(r), float(v)) for c, n, r, v in zip(channels, orders_of, returning, further)]
    schema = "channel string, orders long, returning_share double, expected_further_orders double"
    return orders.sparkSession.createDataFrame(rows, schema)
