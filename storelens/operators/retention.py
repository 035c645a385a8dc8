"""The chance that a customer orders again, learned from what customers did before."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import utc_date

#: Earlier dates learned from, each a horizon before the next.
PERIODS = 4
#: Upper bounds of the classes of each measure of a history; a last class takes the rest.
CLASSES = {
    "days_since_last": (14, 30, 60, 90, 180, 365),
    "days_since_first": (30, 90, 180, 365),
    "order_days": (1, 2, 3, 5, 10),
    "recent_order_days": (0, 1, 2, 3),
}
#: Penalty on squared weights, in customers.
RIDGE = 1.0


def _histories(days: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """Each customer's history at each date: the class of every measure, and whether an order follows within the horizon.

    One aggregate serves all dates, combined before the shuffle. Customers without an order before a date are left out.
    """
    measures = []
    for date in dates:
        at = F.lit(date)
        before = F.col("day") < at
        recent = before & (F.col("day") >= F.date_sub(at, horizon))
        measures.append(
            F.struct(
                at.alias("date"),
                F.datediff(at, F.max(F.when(before, F.col("day")))).alias("days_since_last"),
                F.datediff(at, F.min(F.when(before, F.col("day")))).alias("days_since_first"),
                F.count(F.when(before, 1)).alias("order_days"),
                F.count(F.when(recent, 1)).alias("recent_order_days"),
                F.coalesce(F.max((F.col("day") >= at) & (F.col("day") < F.date_add(at, horizon))), F.lit(False)).alias("returned"),
            )
        )
    histories = days.groupBy("customer_id").agg(F.array(*measures).alias("h")).select("customer_id", F.inline("h")).where("order_days > 0")
    classes = {name: sum((F.col(name) > b).cast("int") for b in bounds) for name, bounds in CLASSES.items()}
    return histories.withColumns(classes)


def _learned(cells: list, ridge: float = RIDGE) -> tuple[float, dict[str, list[float]]]:
    """Constant and weight of every class, by logistic regression on counts of equal histories."""
    names = [(name, k) for name, bounds in CLASSES.items() for k in range(len(bounds) + 1)]
    x = np.array([[1.0] + [float(cell[name] == k) for name, k in names] for cell in cells]).reshape(-1, len(names) + 1)
    n, returned = (np.array([cell[c] for cell in cells], float) for c in ("customers", "returned"))
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [ridge] * len(names))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (returned - n * p) - penalty @ weights)
        weights += np.clip(step, -2, 2)
    of_class = {name: [float(w) for w, (other, _) in zip(weights[1:], names) if other == name] for name in CLASSES}
    return float(weights[0]), of_class


def _chance(constant: float, weights: dict[str, list[float]]) -> Column:
    score = F.lit(constant)
    for name, of_class in weights.items():
        score = score + F.get(F.array(*[F.lit(w) for w in of_class]), F.col(name))
    return 1 / (1 + F.exp(-score))


def repeat_purchase_scores(orders: DataFrame, score_date: str | dt.date = "2020-10-03", horizon: int = 90) -> DataFrame:
    """Each customer's chance to order within ``horizon`` days from ``score_date`` on, for win-back campaigns.

    The model learns from the customers' histories at earlier dates, whose outcome was known before
    ``score_date``: how long ago the first and last order were, on how many days a customer ordered, and
    on how many lately. These fall into classes, so Spark passes on only the number of customers in each
    combination. Orders from ``score_date`` on decide ``returned`` and nothing else. One row per customer with an
    earlier order: ``customer_id``, ``orders_before``, ``returned``, ``return_probability``.
    """
    score_date = dt.date.fromisoformat(str(score_date))
    dated = orders.select("customer_id", "order_id", utc_date("order_timestamp").alias("day")).where(
        "customer_id is not null and day is not null"
    )
    days = dated.select("customer_id", "day").distinct()
    earlier = [score_date - dt.timedelta(days=horizon * k) for k in range(PERIODS, 0, -1)]
    cells = (
        _histories(days.where(F.col("day") < F.lit(score_date)), earlier, horizon)
        .groupBy(*CLASSES)
        .agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("returned"), 1)).alias("returned"))
        .orderBy(*CLASSES)
        .collect()
    )
    scored = _histories(days, [score_date], horizon).select("customer_id", "returned", _chance(*_learned(cells)).alias("return_probability"))
    counts = dated.where(F.col("day") < F.lit(score_date)).groupBy("customer_id").agg(F.countDistinct("order_id").alias("orders_before"))
    return scored.join(counts, "customer_id").select("customer_id", "orders_before", "returned", "return_probability")
