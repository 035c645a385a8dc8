"""Raw-data check jobs over a folder of raw tables, and the whole validation run.

Each ``check_*`` function takes ``(spark, source_dir)`` and returns the check's
result rows with its default expectations. :func:`run_validation` runs every
check, keeps their detail rows, and rolls them up to a verdict per group.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelens.operators import profiling, quality
from storelens.sources import storage
from storelens.sources.raw import RawTables
from storelens.sources.schemas import RAW_TABLES

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, source) -> RawTables:
    """Raw tables of a folder of ``<name>.parquet`` files, or an existing accessor."""
    return source if isinstance(source, RawTables) else RawTables(spark, source)


def _tables(raw: RawTables, names) -> dict[str, DataFrame]:
    return {n: raw.get(n) for n in names}


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness, variety and range of every column of the raw tables and the product lookup."""
    return profiling.profile_tables(_tables(_raw(spark, source_dir), [*RAW_TABLES, "product_map"]))


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table holds exactly its expected number of rows."""
    raw = _raw(spark, source_dir)
    return quality.check_row_counts(_tables(raw, RAW_TABLES), quality.DEFAULT_ROW_COUNTS)


def check_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table's date column lies within its allowed inclusive range."""
    raw = _raw(spark, source_dir)
    return quality.check_date_ranges(_tables(raw, RAW_TABLES), quality.DEFAULT_DATE_RANGES)


def check_key_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of each raw table's key columns."""
    raw = _raw(spark, source_dir)
    return quality.check_key_nulls(_tables(raw, RAW_TABLES), quality.DEFAULT_KEY_COLUMNS)


def scan_forbidden_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each raw table whose text mentions a forbidden term."""
    raw = _raw(spark, source_dir)
    return quality.scan_forbidden_terms(_tables(raw, RAW_TABLES), quality.DEFAULT_FORBIDDEN_TERMS)


def check_lookup_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product lookup row count and distinct product codes."""
    return quality.check_lookup_size(_raw(spark, source_dir).product_map)


def check_mapping_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line is mapped to a product."""
    return quality.check_mapping_coverage(_raw(spark, source_dir).shop_order_lines)


def check_category_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product families of the lines exist in the lookup."""
    raw = _raw(spark, source_dir)
    return quality.check_category_domain(raw.shop_order_lines, raw.product_map)


def check_lookup_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct normalized product names unknown to the lookup."""
    raw = _raw(spark, source_dir)
    return quality.check_lookup_orphans(raw.shop_order_lines, raw.product_map)


def check_masked_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product columns of the lines hold only masked identifiers."""
    return quality.check_masked_values(_raw(spark, source_dir).shop_order_lines)


def check_bundle_flag_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line/lookup pairs whose bundle flags disagree."""
    raw = _raw(spark, source_dir)
    return quality.check_bundle_flag_agreement(raw.shop_order_lines, raw.product_map)


def check_bundle_implication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the bundle family are flagged as bundles."""
    return quality.check_bundle_implication(_raw(spark, source_dir).shop_order_lines)


def check_item_id_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shopping-ad item ids are masked identifiers."""
    return quality.check_item_id_format(_raw(spark, source_dir).shopping_product_monthly)


def check_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core orders and lines carry no excluded order source or id."""
    raw = _raw(spark, source_dir)
    return quality.check_exclusions(_tables(raw, ("shop_orders_core", "shop_order_lines")))


def check_raw_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """No clear-text email address in the order and line tables."""
    raw = _raw(spark, source_dir)
    return quality.check_raw_emails(_tables(raw, ("shop_orders", "shop_orders_core", "shop_order_lines")))


def check_state_sentinel(spark: SparkSession, source_dir: str) -> DataFrame:
    """No placeholder state code in the order tables."""
    raw = _raw(spark, source_dir)
    return quality.check_state_sentinel(_tables(raw, ("shop_orders", "shop_orders_core")))


def check_core_subset_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core orders are no more than all orders."""
    raw = _raw(spark, source_dir)
    return quality.check_core_subset_size(raw.shop_orders_core, raw.shop_orders)


def check_orphan_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct line order ids missing from all orders."""
    raw = _raw(spark, source_dir)
    return quality.check_orphan_order_keys(raw.shop_order_lines, raw.shop_orders)


def check_expected_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ad spend feed reports exactly the expected platforms."""
    return quality.check_expected_platforms(spark, _raw(spark, source_dir).ad_spend_daily)


#: Every check of the validation suite in run order, with its group.
SUITE: tuple[tuple[str, Callable[[SparkSession, str], DataFrame]], ...] = (
    ("3.1", check_row_counts),
    ("3.2", check_date_ranges),
    ("3.3", check_key_nulls),
    ("3.4", scan_forbidden_terms),
    ("3.5", check_lookup_size),
    ("3.5", check_mapping_coverage),
    ("3.5", check_category_domain),
    ("3.5", check_lookup_orphans),
    ("3.5", check_masked_values),
    ("3.5", check_bundle_flag_agreement),
    ("3.5", check_bundle_implication),
    ("3.5", check_item_id_format),
    ("3.6", check_exclusions),
    ("3.7", check_raw_emails),
    ("3.7", check_state_sentinel),
    ("3.8", check_core_subset_size),
    ("3.8", check_orphan_order_keys),
    ("3.8", check_expected_platforms),
)

RESULT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in quality.RESULT_COLUMNS])


class ValidationFailed(RuntimeError):
    """Raised by :func:`run_validation` when asked to and the suite fails."""


@dataclass
class ValidationRun:
    summary: DataFrame
    details: DataFrame
    errors: dict[str, str] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return self.summary.where("group_id = 'all' AND status = 'PASS'").count() == 1


def run_validation(
    spark: SparkSession,
    source_dir: str | RawTables,
    details_dir: str | None = None,
    raise_on_failure: bool = False,
    suite=SUITE,
    parallel_checks: int = 4,
) -> ValidationRun:
    """Run every check, keep the detail rows, and roll them up per group.

    All checks run as one query, in which each raw table is scanned once for
    the figures of every row-level check. A check that cannot be built (a
    missing table) fails its group; if the combined query fails, the checks
    are run apart, up to ``parallel_checks`` at once, so that only the ones
    that cannot run fail their groups. The detail rows, which may be many when a
    column is damaged, are written by Spark as a versioned ``check_results`` table
    under ``details_dir`` (default: a fresh folder in the session's shared folder).
    The groups that fail are always logged as an error.
    """

    not_run: dict[str, int] = {}
    errors: dict[str, str] = {}

    def failed(group: str, check, exc: Exception) -> None:
        not_run[group] = not_run.get(group, 0) + 1
        errors[check.__name__] = f"{type(exc).__name__}: {exc}"
        log.warning("check %s could not run: %s", check.__name__, exc)

    raw = _raw(spark, source_dir)  # one scan object per table, shared by every check
    built = []
    for group, check in suite:
        try:
            built.append((group, check, check(spark, raw)))
        except Exception as exc:  # e.g. a missing table: fails its group only
            failed(group, check, exc)
    if details_dir is None:
        details_dir = os.path.join(storage.shared_dir(spark), "storelens", "checks", uuid.uuid4().hex)
    table_dir = os.path.join(details_dir, "check_results")
    none = spark.createDataFrame([], RESULT_SCHEMA)
    try:
        # One query for the whole suite: the per-table figures of all row-level
        # checks are scalar subqueries, which Catalyst merges into one
        # aggregate per table, so each table is scanned once.
        version = storage.replace_table(quality.union_all([none, *[frame for _, _, frame in built]]), table_dir)
    except Exception:  # some check fails at run time: run them apart to isolate it
        def run_one(item):
            _, check, frame = item
            try:
                return storage.replace_table(frame, os.path.join(details_dir, "apart", check.__name__)), None
            except Exception as exc:
                return None, exc

        with ThreadPoolExecutor(max_workers=max(1, parallel_checks)) as pool:
            outcomes = list(pool.map(run_one, built))
        parts = [none]
        for (group, check, _), (part, exc) in zip(built, outcomes):
            if exc is None:
                parts.append(storage.read_version(spark, part, RESULT_SCHEMA))
            else:
                failed(group, check, exc)
        version = storage.replace_table(quality.union_all(parts), table_dir)
    details = storage.read_version(spark, version, RESULT_SCHEMA)
    summary = quality.quality_summary(spark, details, not_run)
    run = ValidationRun(summary=summary, details=details, errors=errors)
    failing = [row.group_id for row in summary.where("status = 'FAIL' AND group_id <> 'all'").collect()]
    if failing:
        log.error("raw-data validation failed in groups %s", ", ".join(sorted(failing)))
    if raise_on_failure and not run.passed:
        raise ValidationFailed(f"raw-data validation failed in {sorted(failing)}; could not run: {sorted(errors)}")
    return run


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per check group and for the suite over all check results."""
    return run_validation(spark, source_dir).summary


def validate_raw_tables(
    spark: SparkSession, source_dir: str, details_dir: str | None = None, raise_on_failure: bool = False
) -> DataFrame:
    """Whole validation job: every check group run, one verdict per group and for the suite.

    The detail rows of every check are kept as a versioned ``check_results``
    table under ``details_dir`` (default: the session's shared folder). With
    ``raise_on_failure`` a failing suite raises :class:`ValidationFailed`
    after the details are stored, so a scheduler sees the run fail.
    """
    if details_dir is None:
        details_dir = os.path.join(storage.shared_dir(spark), "storelens", "validation")
    return run_validation(spark, source_dir, details_dir, raise_on_failure).summary


def check_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows of every check of the suite."""
    return run_validation(spark, source_dir).details


def summary_of(spark: SparkSession, results: DataFrame, not_run: Mapping[str, int] | None = None) -> DataFrame:
    """Roll check result rows up to the group verdicts."""
    return quality.quality_summary(spark, results, not_run)
