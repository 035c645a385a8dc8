"""Column expressions shared by every model.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Text that stands in for a NULL input of a surrogate key, so that a NULL and an
# empty string hash differently. Keys must equal those of existing warehouses
# built with the same convention, so the marker is fixed.
KEY_NULL_MARKER = "_dbt_utils_surrogate_key_null_"

# Money and other double measures are summed exactly at this precision and
# scale, then turned back into doubles. Exact sums make totals independent of
# partitioning and row order, so a ratio that lands on a rounding tie rounds the
# same way on every run and cluster size.
# Ten digits are left for the sum of up to ten billion of the largest values.
EXACT_SUM_TYPE = "decimal(28,6)"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Hex MD5 of the values as text joined by '-', NULL written as the marker."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(KEY_NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def ratio(a: str | Column, b: str | Column, places: int = 2) -> Column:
    """a / b rounded half away from zero; NULL when b is 0 or either side is NULL."""
    return F.round(F.try_divide(_col(a).cast("double"), _col(b)), places)


def pct(a: str | Column, b: str | Column, places: int = 2) -> Column:
    """100 * a / b rounded half away from zero; NULL when b is 0 or either is NULL."""
    return F.round(F.try_divide(F.lit(100.0) * _col(a), _col(b)), places)


def exact_sum(c: str | Column, window: WindowSpec | None = None) -> Column:
    """Sum of a double column (over a window), exact to six decimals; NULL if all values are NULL.

    What a value has beyond the decimal type (smaller digits, NaN, infinities, very
    large numbers) is summed apart and added, so every value reaches the total.
    """
    value = _col(c).cast("double")
    exact = value.try_cast(EXACT_SUM_TYPE)
    rest = value - F.coalesce(exact.cast("double"), F.lit(0.0))
    exact, rest = F.sum(exact), F.sum(rest)
    if window is not None:
        exact, rest = exact.over(window), rest.over(window)
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + rest


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone is."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")


def utc_month(c: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return month_start(utc_date(c))


def whole_months_between(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months from one date's month to another's (day of month ignored)."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("bigint")


def count_if(cond: Column) -> Column:
    """Rows where a condition is true (NULL counts as false); 0 on no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")
