"""Raw-data quality checks.

Every check returns a lazy DataFrame of result rows
``(check_id, table_name, subject, observed, expected, status)``, all text, so
results of different checks union into one table. Row-level figures are
scalar subqueries over the table (:func:`table_metric`); Catalyst merges those
over one table into a single aggregate, so a table is scanned once however
many columns and checks test it in one query. Checks that compare two tables
aggregate each side first, so only small frames are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from storelens.functions.columns import count_if, utc_date

RESULT_COLUMNS = ("check_id", "table_name", "subject", "observed", "expected", "status")

# Expected row counts of the eleven exports of the full production load.
DEFAULT_ROW_COUNTS: dict[str, int] = {
    "shop_orders": 610176,
    "shop_orders_core": 583550,
    "shop_order_lines": 650515,
    "social_campaign_daily": 3563,
    "social_account_daily": 365,
    "social_adset_monthly": 1749,
    "search_keyword_monthly": 1032,
    "shopping_product_monthly": 261,
    "ad_spend_daily": 1829,
    "web_traffic_monthly": 2301,
    "retail_weekly": 1272,
}

# Allowed inclusive date range of each export: (date column, first, last).
DEFAULT_DATE_RANGES: dict[str, tuple[str, str, str]] = {
    "shop_orders": ("timestamp", "2019-01-01", "2020-12-31"),
    "shop_orders_core": ("timestamp", "2019-01-01", "2020-12-31"),
    "shop_order_lines": ("timestamp", "2019-01-01", "2020-12-31"),
    "social_campaign_daily": ("reporting_starts", "2020-01-01", "2020-12-31"),
    "social_account_daily": ("reporting_starts", "2019-01-01", "2019-12-31"),
    "social_adset_monthly": ("date", "2019-01-01", "2020-12-31"),
    "search_keyword_monthly": ("month", "2019-01-01", "2020-12-31"),
    "shopping_product_monthly": ("month", "2019-01-01", "2020-12-31"),
    "ad_spend_daily": ("date", "2019-01-01", "2020-12-31"),
    "web_traffic_monthly": ("month_of_year", "2019-01-01", "2020-12-31"),
    "retail_weekly": ("week_ending_date", "2019-01-05", "2021-01-02"),
}

# Key columns that must never be NULL, per export.
DEFAULT_KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id", "timestamp"),
    "shop_orders_core": ("order_id", "timestamp"),
    "shop_order_lines": ("order_id", "timestamp"),
    "social_campaign_daily": ("reporting_starts", "campaign_name"),
    "social_account_daily": ("reporting_starts",),
    "social_adset_monthly": ("date", "ad_set_id"),
    "search_keyword_monthly": ("month", "keyword_category"),
    "shopping_product_monthly": ("month", "item_id"),
    "ad_spend_daily": ("date", "platform"),
    "web_traffic_monthly": ("month_of_year", "source_medium"),
    "retail_weekly": ("week_ending_date", "upc"),
}

# Lower-case terms that must not appear in any exported text (the masked brand).
DEFAULT_FORBIDDEN_TERMS: tuple[str, ...] = ("lumivera",)

# Masked identifiers: one of these prefixes, a hyphen and ASCII digits, nothing else.
MASKED_PRODUCT_PREFIXES = ("SKU", "PRODUCT", "Product", "VARIANT", "PRODUCT_ID", "VARIANT_ID", "UNMAPPED-ITEM")
MASKED_ITEM_PREFIXES = ("PRODUCT_ID", "VARIANT_ID", "SKU", "UNMAPPED-ITEM")
MASKED_COLUMNS = ("sku", "product", "normalized_sku", "normalized_product_name")

# Order sources that the core-commerce export excludes (drafts and two wholesale channels).
DEFAULT_EXCLUDED_SOURCES = ("draft_order", "5550101", "5550202")

# Placeholder state code that must not survive anonymisation.
DEFAULT_STATE_SENTINEL = "QQX"

# Platforms the daily ad spend feed must report.
DEFAULT_PLATFORMS = ("bing", "facebook", "google_ads", "pinterest")

# Check groups of the validation suite and the check ids in each.
CHECK_GROUPS: dict[str, tuple[str, ...]] = {
    "3.1": ("row_count",),
    "3.2": ("date_range",),
    "3.3": ("key_nulls",),
    "3.4": ("forbidden_terms",),
    "3.5": ("lookup_size", "mapping_coverage", "family_domain", "lookup_orphans", "masked_values",
            "bundle_agreement", "bundle_implication", "item_id_format"),
    "3.6": ("exclusions",),
    "3.7": ("raw_emails", "state_sentinel"),
    "3.8": ("core_subset", "orphan_orders", "platforms"),
}


def masked_pattern(prefixes: Iterable[str]) -> str:
    """Anchored Java regex: whole value is a prefix, '-', and ASCII digits (no trailing newline)."""
    alts = "|".join(p.replace("-", "\\-") for p in prefixes)
    return f"^(?:{alts})-[0-9]+\\z"


def _text(c: Column) -> Column:
    return c.cast("string")


def _status(passed: Column) -> Column:
    return F.when(F.coalesce(passed, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL"))


def result(
    frame: DataFrame,
    check_id: str,
    table_name: str | Column,
    subject: str | Column,
    observed: Column,
    expected: str | Column,
    status: Column,
) -> DataFrame:
    """Project a frame to the result columns."""

    def lit_or(c):
        return F.lit(c) if isinstance(c, str) else c

    return frame.select(
        F.lit(check_id).alias("check_id"),
        lit_or(table_name).cast("string").alias("table_name"),
        lit_or(subject).cast("string").alias("subject"),
        observed.cast("string").alias("observed"),
        lit_or(expected).cast("string").alias("expected"),
        status.alias("status"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_metric(df: DataFrame, expr: Column) -> Column:
    """One aggregate value of a table, as a scalar subquery.

    Row-level checks express every figure this way. Catalyst merges scalar
    subqueries that aggregate the same table into a single aggregate, so when
    several checks run in one query (as the validation suite does) each table
    is scanned once for all of their figures.
    """
    return df.agg(expr.alias("v")).scalar()


def table_metrics(df: DataFrame, **exprs: Column) -> Column:
    """Several aggregate values of a table as one scalar subquery returning a struct."""
    return df.agg(F.struct(*[e.alias(k) for k, e in exprs.items()]).alias("v")).scalar()


def _single_row(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1)


def _zero_check(df: DataFrame, check_id: str, table: str, subject: str, violations: Column) -> DataFrame:
    frame = _single_row(df).select(table_metric(df, count_if(violations)).alias("n"))
    return result(frame, check_id, table, subject, _text(F.col("n")), "0", _status(F.col("n") == 0))


def _per_column(df: DataFrame, check_id: str, table: str, tests: Mapping[str, Column]) -> DataFrame:
    """Violation counts of several tests over ``df``, one result row per test."""
    figures = table_metrics(df, **{f"c{i}": count_if(cond) for i, cond in enumerate(tests.values())})
    rows = F.explode(F.array(*[
        F.struct(F.lit(subject).alias("subject"), figures.getField(f"c{i}").alias("n"))
        for i, subject in enumerate(tests)
    ])).alias("r")
    flat = _single_row(df).select(rows).select("r.subject", "r.n")
    return result(flat, check_id, table, F.col("subject"), _text(F.col("n")), "0", _status(F.col("n") == 0))


# 3.1 ---------------------------------------------------------------------------------------------

def check_row_counts(tables: Mapping[str, DataFrame], expected: Mapping[str, int]) -> DataFrame:
    """Exact row count of each table named in ``expected``."""
    frames = []
    for name, want in expected.items():
        df = tables[name]
        frame = _single_row(df).select(table_metric(df, F.count(F.lit(1))).alias("n"))
        frames.append(result(frame, "row_count", name, "rows", _text(F.col("n")), str(int(want)),
                             _status(F.col("n") == F.lit(int(want)))))
    return union_all(frames)


# 3.2 ---------------------------------------------------------------------------------------------

def as_date(df: DataFrame, column: str) -> Column:
    """The UTC calendar date of a date or time column."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, TimestampType):
        return utc_date(column)
    if isinstance(dtype, (DateType, TimestampNTZType)):
        return F.to_date(F.col(column))
    return F.to_date(F.col(column))


def check_date_ranges(
    tables: Mapping[str, DataFrame], ranges: Mapping[str, tuple[str, str, str]] = DEFAULT_DATE_RANGES
) -> DataFrame:
    """Min and max UTC date of each table's date column lie within inclusive bounds.

    Gaps pass; an empty or all-NULL column fails with a NULL observation.
    """
    frames = []
    for name, (column, lo, hi) in ranges.items():
        df = tables[name]
        d = as_date(df, column)
        bounds = table_metrics(df, lo=F.min(d), hi=F.max(d))
        agg = _single_row(df).select(bounds.getField("lo").alias("lo"), bounds.getField("hi").alias("hi"))
        observed = F.concat(F.col("lo").cast("string"), F.lit(".."), F.col("hi").cast("string"))
        passed = (F.col("lo") >= F.lit(lo).cast("date")) & (F.col("hi") <= F.lit(hi).cast("date"))
        frames.append(result(agg, "date_range", name, column, observed, f"{lo}..{hi}", _status(passed)))
    return union_all(frames)


# 3.3 ---------------------------------------------------------------------------------------------

def check_key_nulls(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = DEFAULT_KEY_COLUMNS
) -> DataFrame:
    """NULL count of each key column; one scan per table."""
    return union_all([
        _per_column(tables[name], "key_nulls", name, {c: F.col(c).isNull() for c in cols})
        for name, cols in keys.items()
    ])


# 3.4 ---------------------------------------------------------------------------------------------

def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def mentions_any(df: DataFrame, terms: Sequence[str]) -> Column:
    """Whether a row's text columns, joined by a space and lower-cased, contain any term."""
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in _text_columns(df)]))
    hit = F.lit(False)
    for term in terms:
        hit = hit | text.contains(term.lower())
    return hit


def scan_forbidden_terms(
    tables: Mapping[str, DataFrame], terms: Sequence[str] = DEFAULT_FORBIDDEN_TERMS
) -> DataFrame:
    """Rows whose text columns, joined by a space and lower-cased, contain any term.

    Matches inside longer words and across adjacent columns count. Tables
    without text columns are skipped; a final row totals all tables.
    """
    counts = []
    for name, df in tables.items():
        if not _text_columns(df):
            continue
        counts.append((name, table_metric(df, count_if(mentions_any(df, terms))), df))
    if not counts:  # no table has text: only the total row, which is 0
        spark = next(iter(tables.values())).sparkSession
        zero = spark.range(1).select(F.lit("all").alias("t"), F.lit(0).cast("bigint").alias("n"))
        return result(zero, "forbidden_terms", F.col("t"), "rows", _text(F.col("n")), "0", _status(F.col("n") == 0))
    one = _single_row(counts[0][2])
    total = None
    for _, n, _ in counts:
        total = n if total is None else total + n
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("t"), n.alias("n")) for name, n, _ in counts
    ] + [F.struct(F.lit("all").alias("t"), total.alias("n"))])).alias("r")).select("r.t", "r.n")
    return result(rows, "forbidden_terms", F.col("t"), "rows", _text(F.col("n")), "0", _status(F.col("n") == 0))


# 3.5 ---------------------------------------------------------------------------------------------

def check_lookup_size(lookup: DataFrame, rows: int = 75, products: int = 42) -> DataFrame:
    """Lookup row count and distinct product codes match their expectations."""
    figures = table_metrics(
        lookup, rows=F.count(F.lit(1)), distinct_products=F.countDistinct("anonymized_product_code")
    )
    agg = _single_row(lookup).select(
        figures.getField("rows").alias("rows"), figures.getField("distinct_products").alias("distinct_products")
    )
    pairs = agg.select(F.explode(F.array(
        F.struct(F.lit("rows").alias("s"), F.col("rows").alias("n"), F.lit(int(rows)).cast("bigint").alias("e")),
        F.struct(F.lit("distinct_products").alias("s"), F.col("distinct_products").alias("n"),
                 F.lit(int(products)).cast("bigint").alias("e")),
    )).alias("r")).select("r.*")
    return result(pairs, "lookup_size", "product_map", F.col("s"), _text(F.col("n")), _text(F.col("e")),
                  _status(F.col("n") == F.col("e")))


def check_mapping_coverage(
    lines: DataFrame, expected_mapped: int | None = None, status_col: str = "product_mapping_status"
) -> DataFrame:
    """Mapped lines equal the expectation (default: all lines); none unmapped or in review."""
    s = F.col(status_col)
    figures = table_metrics(
        lines,
        total=F.count(F.lit(1)),
        mapped=count_if(s == "mapped"),
        unmapped=count_if(s == "unmapped"),
        review_required=count_if(s == "review_required"),
    )
    agg = _single_row(lines).select(
        *[figures.getField(k).alias(k) for k in ("total", "mapped", "unmapped", "review_required")]
    )
    want_mapped = F.col("total") if expected_mapped is None else F.lit(int(expected_mapped)).cast("bigint")
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("mapped").alias("s"), F.col("mapped").alias("n"), want_mapped.alias("e")),
        F.struct(F.lit("unmapped").alias("s"), F.col("unmapped").alias("n"), F.lit(0).cast("bigint").alias("e")),
        F.struct(F.lit("review_required").alias("s"), F.col("review_required").alias("n"),
                 F.lit(0).cast("bigint").alias("e")),
    )).alias("r")).select("r.*")
    return result(rows, "mapping_coverage", "shop_order_lines", F.col("s"), _text(F.col("n")),
                  _text(F.col("e")), _status(F.col("n") == F.col("e")))


def _set_difference_report(
    observed: DataFrame, wanted: DataFrame, column: str
) -> DataFrame:
    """Distinct values tagged by side: (value, in_observed, in_wanted); NULL is a value.

    Both sides are reduced to distinct values and stacked, then grouped, so
    no join on a possibly NULL key is needed.
    """
    a = observed.select(F.col(column).alias("v")).distinct().select("v", F.lit(True).alias("o"), F.lit(False).alias("w"))
    b = wanted.select(F.col(column).alias("v")).distinct().select("v", F.lit(False).alias("o"), F.lit(True).alias("w"))
    return a.unionByName(b).groupBy("v").agg(F.max("o").alias("o"), F.max("w").alias("w"))


def check_category_domain(lines: DataFrame, lookup: DataFrame, column: str = "product_family") -> DataFrame:
    """Families only in the lines fail; families only in the lookup are informational."""
    sides = _set_difference_report(lines, lookup, column)
    only = sides.where(~(F.col("o") & F.col("w")))
    detail = result(
        only, "family_domain", "shop_order_lines", F.col("v"),
        F.when(F.col("o"), F.lit("lines_only")).otherwise(F.lit("lookup_only")),
        "both",
        F.when(F.col("o"), F.lit("FAIL")).otherwise(F.lit("INFO")),
    )
    total = sides.agg(count_if(F.col("o") & ~F.col("w")).alias("n"))
    summary = result(total, "family_domain", "shop_order_lines", "*", _text(F.col("n")), "0",
                     _status(F.col("n") == 0))
    return detail.unionByName(summary)


def check_lookup_orphans(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct non-NULL normalized product names that no lookup row names."""
    names = lines.where(F.col("normalized_product_name").isNotNull()).select(
        F.col("normalized_product_name").alias("name")).distinct()
    known = lookup.select(F.col("anonymized_product_name").alias("name")).where(F.col("name").isNotNull()).distinct()
    orphans = names.join(known, "name", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    return result(orphans, "lookup_orphans", "shop_order_lines", "normalized_product_name",
                  _text(F.col("n")), "0", _status(F.col("n") == 0))


def check_masked_values(
    lines: DataFrame, columns: Sequence[str] = MASKED_COLUMNS, prefixes: Sequence[str] = MASKED_PRODUCT_PREFIXES
) -> DataFrame:
    """Non-NULL values of product columns that are not masked identifiers, per column."""
    pattern = masked_pattern(prefixes)
    tests = {c: F.col(c).isNotNull() & ~F.col(c).rlike(pattern) for c in columns}
    return _per_column(lines, "masked_values", "shop_order_lines", tests)


def check_bundle_flag_agreement(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Line/lookup pairs of the same product name whose bundle flags differ.

    Lines are first counted per (name, flag), which collapses a hot product to
    two rows, so the join with the lookup is between small frames.
    """
    flags = (
        lines.where(F.col("normalized_product_name").isNotNull() & F.col("is_bundle").isNotNull())
        .groupBy(F.col("normalized_product_name").alias("name"), F.col("is_bundle").alias("line_flag"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    ref = lookup.where(F.col("is_bundle").isNotNull()).select(
        F.col("anonymized_product_name").alias("name"), F.col("is_bundle").alias("lookup_flag"))
    pairs = flags.join(ref, "name").where(F.col("line_flag") != F.col("lookup_flag"))
    agg = pairs.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("n"))
    return result(agg, "bundle_agreement", "shop_order_lines", "is_bundle", _text(F.col("n")), "0",
                  _status(F.col("n") == 0))


def check_bundle_implication(lines: DataFrame, family: str = "bundle") -> DataFrame:
    """Lines of the bundle family must be flagged as bundles; a NULL flag fails."""
    bad = (F.col("product_family") == family) & ~F.coalesce(F.col("is_bundle"), F.lit(False))
    return _zero_check(lines, "bundle_implication", "shop_order_lines", "is_bundle", bad)


def check_item_id_format(shopping: DataFrame, prefixes: Sequence[str] = MASKED_ITEM_PREFIXES) -> DataFrame:
    """Non-NULL shopping item ids that are not masked product, variant, sku or unmapped ids."""
    bad = F.col("item_id").isNotNull() & ~F.col("item_id").rlike(masked_pattern(prefixes))
    return _zero_check(shopping, "item_id_format", "shopping_product_monthly", "item_id", bad)


# 3.6 ---------------------------------------------------------------------------------------------

def check_exclusions(
    tables: Mapping[str, DataFrame],
    excluded_sources: Sequence[str] = DEFAULT_EXCLUDED_SOURCES,
    excluded_ids: Sequence[str] = (),
) -> DataFrame:
    """Rows carrying an excluded order source or order id, per table."""

    def among(c: str, values: Sequence[str]) -> Column:
        return F.col(c).isin(list(values)) if values else F.lit(False)

    return union_all([
        _per_column(df, "exclusions", name, {
            "order_source": among("order_source", excluded_sources),
            "order_id": among("order_id", excluded_ids),
        })
        for name, df in tables.items()
    ])


# 3.7 ---------------------------------------------------------------------------------------------

def check_raw_emails(tables: Mapping[str, DataFrame], column: str = "customer_email") -> DataFrame:
    """Rows whose customer email contains '@' (a clear-text address), per table."""
    return union_all([
        _zero_check(df, "raw_emails", name, column, F.col(column).contains("@"))
        for name, df in tables.items()
    ])


def check_state_sentinel(
    tables: Mapping[str, DataFrame], sentinel: str = DEFAULT_STATE_SENTINEL
) -> DataFrame:
    """Rows whose upper-cased state equals the placeholder code, per table."""
    return union_all([
        _zero_check(df, "state_sentinel", name, "state", F.upper(F.col("state")) == sentinel)
        for name, df in tables.items()
    ])


# 3.8 ---------------------------------------------------------------------------------------------

def check_core_subset_size(core: DataFrame, full: DataFrame) -> DataFrame:
    """The core-commerce table has at most as many rows as the table of all orders."""
    both = _single_row(core).select(
        table_metric(core, F.count(F.lit(1))).alias("core"),
        table_metric(full, F.count(F.lit(1))).alias("full"),
    )
    return result(both, "core_subset", "shop_orders_core", "rows", _text(F.col("core")),
                  F.concat(F.lit("<= "), _text(F.col("full"))), _status(F.col("core") <= F.col("full")))


def check_orphan_order_keys(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct non-NULL line order ids missing from the table of all orders."""
    ids = lines.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    known = orders.where(F.col("order_id").isNotNull()).select("order_id")
    orphans = ids.join(known, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    return result(orphans, "orphan_orders", "shop_order_lines", "order_id", _text(F.col("n")), "0",
                  _status(F.col("n") == 0))


def check_expected_platforms(
    spark: SparkSession, spend: DataFrame, expected: Sequence[str] = DEFAULT_PLATFORMS
) -> DataFrame:
    """A missing platform fails; a platform not expected (NULL included) only warns."""
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(p) for p in expected])).alias("platform"))
    sides = _set_difference_report(spend, wanted, "platform")
    only = sides.where(~(F.col("o") & F.col("w")))
    detail = result(
        only, "platforms", "ad_spend_daily", F.col("v"),
        F.when(F.col("w"), F.lit("missing")).otherwise(F.lit("extra")),
        F.when(F.col("w"), F.lit("present")).otherwise(F.lit("absent")),
        F.when(F.col("w"), F.lit("FAIL")).otherwise(F.lit("WARN")),
    )
    missing = sides.agg(count_if(F.col("w") & ~F.col("o")).alias("n"))
    summary = result(missing, "platforms", "ad_spend_daily", "*", _text(F.col("n")), "0",
                     _status(F.col("n") == 0))
    return detail.unionByName(summary)


# roll-up -----------------------------------------------------------------------------------------

def group_of(check_id: Column, groups: Mapping[str, Sequence[str]] = CHECK_GROUPS) -> Column:
    expr = None
    for gid, ids in groups.items():
        cond = check_id.isin(list(ids))
        expr = F.when(cond, F.lit(gid)) if expr is None else expr.when(cond, F.lit(gid))
    return expr


def quality_summary(
    spark: SparkSession,
    results: DataFrame,
    not_run: Mapping[str, int] | None = None,
    groups: Mapping[str, Sequence[str]] = CHECK_GROUPS,
) -> DataFrame:
    """Failed checks per group and for the whole suite.

    A group fails when any of its result rows fails or any of its checks could
    not run (``not_run`` counts those per group); WARN and INFO never fail.
    """
    not_run = dict(not_run or {})
    group_rows = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(g).alias("group_id"), F.lit(int(not_run.get(g, 0))).cast("bigint").alias("not_run"))
        for g in groups
    ])).alias("g")).select("g.*")
    fails = (
        results.where(F.col("status") == "FAIL")
        .groupBy(group_of(F.col("check_id"), groups).alias("group_id"))
        .agg(F.count(F.lit(1)).alias("fails"))
    )
    per_group = group_rows.join(fails, "group_id", "left").select(
        "group_id", (F.coalesce(F.col("fails"), F.lit(0)) + F.col("not_run")).cast("bigint").alias("failed_checks")
    )
    total = per_group.agg(F.sum("failed_checks").cast("bigint").alias("failed_checks")).select(
        F.lit("all").alias("group_id"), "failed_checks")
    rows = per_group.unionByName(total)
    return rows.select(
        "group_id", "failed_checks",
        F.when(F.col("failed_checks") > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
    )
