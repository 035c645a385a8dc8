"""Session settings the jobs are designed for.

The jobs rely on adaptive query execution (AQE) for three things: choosing
broadcast joins only after measuring a side at run time, splitting skewed
shuffle partitions (one shared account or a hero product can hold a large
share of rows), and coalescing the many small partitions that the monthly and
daily aggregates produce. :func:`recommended_conf` returns those settings,
sized for the number of cores a cluster offers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int, shuffle_partition_mb: int = 256) -> dict[str, str]:
    """Settings for a session with ``total_cores`` executor cores.

    The initial shuffle partition count is generous (4 per core) and AQE
    coalesces it to partitions of about ``shuffle_partition_mb`` after each
    map stage, so the same settings serve a small nightly batch and a full
    rebuild. Broadcasts are limited to sides measured below 64 MB.
    """
    partitions = max(8, 4 * total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{shuffle_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{shuffle_partition_mb}m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        # Batch jobs do not need PySpark to record the Python call site of every
        # DataFrame call for error messages; it costs JVM round trips while the
        # plans are built. It is read once per process, so set it at session start.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark
