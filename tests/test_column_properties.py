"""Column helpers against plain-Python definitions on generated values."""

from __future__ import annotations

import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storelens.functions.columns import KEY_NULL_MARKER, exact_sum, ratio, surrogate_key

cents = st.integers(min_value=-10_000_000, max_value=10_000_000)


def _half_away(x: float) -> float:
    d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(d) + 0.0


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(cents, st.integers(min_value=0, max_value=50)), min_size=1, max_size=30))
def test_ratio_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame([(c / 100.0, n) for c, n in pairs], "a double, b long")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    want = [None if n == 0 else _half_away((c / 100.0) / n) for c, n in pairs]
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cents, min_size=1, max_size=60))
def test_exact_sum_is_the_decimal_sum(spark, values):
    df = spark.createDataFrame([(v / 100.0,) for v in values], "x double").repartition(3)
    (got,) = df.agg(exact_sum("x")).first()
    assert got == float(sum(Decimal(v) / 100 for v in values))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=8)), min_size=1, max_size=4))
def test_surrogate_key_is_md5_of_joined_text(spark, parts):
    cols = [f"c{i}" for i in range(len(parts))]
    df = spark.createDataFrame([tuple(parts)], ", ".join(f"{c} string" for c in cols))
    (got,) = df.select(surrogate_key(*cols)).first()
    text = "-".join(KEY_NULL_MARKER if p is None else p for p in parts)
    assert got == hashlib.md5(text.encode()).hexdigest()
