"""Result comparison for tests: rows as multisets, doubles within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from storelens.sources.schemas import RAW_TABLES

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "storelens", "operators", "sql")
ALL_TABLES = (*RAW_TABLES, "product_map")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ALL_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_rows(folder: str, sql: str):
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def read_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", f)
    if v is None:
        return ("z", None)
    return ("s", str(v))


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "n":
            out.append((kind, round(v, 4) if isinstance(v, float) else v))
        else:
            out.append((kind, "" if v is None else v))
    return tuple(str(x) for x in out)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n" and isinstance(a[1], float) and isinstance(b[1], float):
        x, y = a[1], b[1]
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Compare two row collections as multisets, doubles within a relative 1e-9."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{context}: row {i} differs\n  got      {ra}\n  expected {re_}")
