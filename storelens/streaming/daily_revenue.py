"""Daily store revenue maintained continuously from a stream of core order rows.

The result must count *distinct* order ids per day while summing revenue over
every row, late rows included, and must survive restarts without counting a
row twice. Structured Streaming cannot keep an exact distinct count in a
streaming aggregation, so the job keeps its own exact state as files, written
append-only (nothing is ever overwritten or deleted):

* **ledger** — per micro-batch attempt, one row per (day, order id) with that
  batch's revenue and quantity for the order, partitioned by month. Each
  attempt writes its own folder and then a commit record; readers use the
  latest committed attempt of every batch. A batch replayed after a crash
  (Spark replays the same files under the same batch id) therefore replaces,
  rather than adds to, its earlier attempt.
* **daily** — the result, a versioned table (see
  :mod:`storelens.sources.storage`) with one row per day. After a batch, only
  the months it touched are recomputed from the ledger, reading only those
  month partitions; the other months are carried over from the previous
  version.

Late rows land in their own day; nothing is dropped for lateness and no
watermark is needed. The stream's checkpoint records which files were
processed, so a restart resumes without loss or double counting.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import exact_sum, ratio, utc_date
from storelens.sources import storage
from storelens.sources.schemas import schema_of

RESULT_COLUMNS = ("order_date", "order_count", "revenue", "quantity", "avg_order_value")

_LEDGER_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("order_month", T.DateType()),
])

_DAILY_SCHEMA = T.StructType([
    T.StructField("order_month", T.DateType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("avg_order_value", T.DoubleType()),
])


def batch_contributions(batch: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Per (UTC day, order id) revenue and quantity of one micro-batch; NULL ids kept as NULL."""
    return batch.groupBy(utc_date(ts_col).alias("order_date"), F.col("order_id")).agg(
        exact_sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
    )


def daily_from_ledger(ledger: DataFrame) -> DataFrame:
    """Daily measures from ledger rows: distinct non-NULL order ids, exact sums."""
    agg = ledger.groupBy("order_month", "order_date").agg(
        F.countDistinct("order_id").alias("order_count"),
        exact_sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
    )
    return agg.withColumn("avg_order_value", ratio("revenue", "order_count"))


class DailyRevenueSink:
    """``foreachBatch`` sink keeping the ledger and the daily table of one state folder."""

    def __init__(self, state_dir: str):
        self.ledger_dir = os.path.join(state_dir, "ledger")
        self.commits_dir = os.path.join(state_dir, "ledger_commits")
        self.daily_dir = os.path.join(state_dir, "daily")

    def committed_ledger(self, spark: SparkSession) -> DataFrame:
        """Ledger rows of the latest committed attempt of every batch."""
        records = spark.read.text(os.path.join(self.commits_dir, "*"))
        latest = (
            records.select(F.split("value", ",").alias("r"))
            .select(F.col("r")[0].cast("long").alias("batch_id"), F.col("r")[1].alias("attempt"))
            .groupBy("batch_id")
            .agg(F.max("attempt").alias("attempt"))
        )
        ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(self.ledger_dir)
        return ledger.join(latest, ["batch_id", "attempt"], "left_semi")

    def _attempts(self, spark: SparkSession, batch_id: int) -> list[str]:
        """Names of the batch's committed attempts."""
        try:
            records = spark.read.text(os.path.join(self.commits_dir, f"{batch_id}-*")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [record.value.split(",")[1] for record in records]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = storage.next_version_name(self._attempts(spark, batch_id))
        contrib = batch_contributions(batch).withColumn("order_month", F.trunc("order_date", "month"))
        target = os.path.join(self.ledger_dir, f"batch_id={batch_id}", f"attempt={attempt}")
        contrib.write.mode("errorifexists").partitionBy("order_month").parquet(target)
        record = spark.range(1).select(F.lit(f"{batch_id},{attempt}").alias("value"))
        record.coalesce(1).write.mode("errorifexists").text(os.path.join(self.commits_dir, f"{batch_id}-{attempt}"))

        written = spark.read.schema(_LEDGER_SCHEMA).parquet(self.ledger_dir).where(
            (F.col("batch_id") == batch_id) & (F.col("attempt") == attempt)
        )
        # The touched months are at most one per calendar month, so the list is
        # small; a literal filter on the partition column prunes the ledger scan.
        months = [r.order_month for r in written.select("order_month").distinct().collect()]
        known = [m for m in months if m is not None]
        touched = F.col("order_month").isin(known) if known else F.lit(False)
        if len(known) < len(months):
            touched = touched | F.col("order_month").isNull()
        fresh = daily_from_ledger(self.committed_ledger(spark).where(touched)).select(*_DAILY_SCHEMA.fieldNames())
        if storage.table_exists(spark, self.daily_dir):
            previous = storage.read_table(spark, self.daily_dir, _DAILY_SCHEMA)
            fresh = previous.where(~F.coalesce(touched, F.lit(False))).unionByName(fresh)
        # One row per calendar day: a single file per version is enough.
        storage.replace_table(fresh.repartition(1), self.daily_dir)

    def result(self, spark: SparkSession) -> DataFrame:
        try:
            daily = storage.read_table(spark, self.daily_dir, _DAILY_SCHEMA)
        except FileNotFoundError:  # no batch has run yet
            daily = spark.createDataFrame([], _DAILY_SCHEMA)
        return daily.select(*RESULT_COLUMNS)


def start_daily_revenue_stream(
    spark: SparkSession,
    landing_path: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming job over core-order Parquet files arriving in ``landing_path``.

    The path is a folder, or a pattern that selects the order exports, files or
    folders of part files, among others. Files are taken in arrival order. Returns the running
    ``StreamingQuery``. With ``available_now`` the query processes everything
    present and stops; otherwise it polls every minute.
    """
    reader = spark.readStream.schema(schema_of("shop_orders_core"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_path).select("timestamp", "order_id", "revenue", "quantity")
    sink = DailyRevenueSink(state_dir)
    writer = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_revenue_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily table maintained by the stream."""
    return DailyRevenueSink(state_dir).result(spark)


def stream_daily_revenue(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the stream over the core orders of a folder until caught up; return the daily table.

    State lives under the session's shared folder, in a folder of its own per
    source folder, unless ``state_dir`` is given; rerunning with the same state
    folder resumes from its checkpoint.
    """
    if state_dir is None:
        state_dir = storage.scoped_dir(spark, "stream_daily_revenue", source_dir)
    exports = os.path.join(storage.qualified(spark, source_dir), "shop_orders_core*.parquet")
    query = start_daily_revenue_stream(spark, exports, state_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return daily_revenue_table(spark, state_dir)
