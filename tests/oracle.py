"""Compare a Spark result with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

STAR_TABLES = [
    "sale_facts",
    "products",
    "customers",
    "sellers",
    "stores",
    "calendar_days",
    "holidays",
    "stock_snapshots",
    "purchase_orders",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STAR_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return _ts(v).to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, (dt.date, pd.Timestamp)):
            out.append((0, str(_ts(v))))
        elif isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
            out.append((0, f"{float(v):+.6e}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (dt.date, pd.Timestamp)) or isinstance(b, (dt.date, pd.Timestamp)):
        return _ts(a) == _ts(b)
    return a == b


def _ts(v):
    t = pd.Timestamp(v)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t


def assert_same(spark_df, base_dir: str, sql: str, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows: same columns, same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(base_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = rows_of(got)
    w = rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        g = sorted(g, key=_key)
        w = sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} column {got.columns[j]}: {x!r} != {y!r}\n{a}\n{b}"
