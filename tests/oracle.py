"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from marketlens.model import LOAD_ORDER


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*(t.name for t in LOAD_ORDER), "payment_times"]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}" if not math.isnan(v) else "nan"))
        elif isinstance(v, Decimal):
            out.append((1, format(v.normalize(), "f")))
        else:
            out.append((1, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_rows_match(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _same(x, y), f"row {i} column {j}: {x!r} != {y!r}\n{a}\n{e}"


def assert_matches_sql(df, sql: str, root: str, ordered: bool = False):
    """Spark DataFrame equals DuckDB's answer to ``sql`` as a multiset (or in order)."""
    expected = duck(root).execute(sql).fetchall()
    expected_cols = None
    actual = [tuple(r) for r in df.collect()]
    assert_rows_match(actual, expected, ordered=ordered)
    return expected_cols
