"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import functools
import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession

from marketlake.plans import jobs

TABLES = (
    "shop_orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
    "order_status_log",
    "customer_versions",
    "customer_moves",
    "products_reload",
)
CURATED = ("orders_enriched", "order_items_enriched", "customer_summary", "delivery_performance")


@functools.cache
def curated_folder(folder: str) -> str:
    """The curated tables as the library builds them (see test_curated.py for their rules)."""
    root = tempfile.mkdtemp(prefix="curated-", dir="/tmp")
    for t in CURATED:
        getattr(jobs, t)(SparkSession.active(), folder).write.parquet(f"{root}/{t}")
    return root


def duckdb_rows(folder: str, sql: str, files: str = "") -> list[tuple]:
    """The rows of a statement over the tables of a folder; ``files`` is a pattern where tables are folders."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}{files}')")
    for t in CURATED:
        if t in sql:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{curated_folder(folder)}/{t}/*.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if v == v else "nan"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except TypeError:
            return False
    return a == b


def assert_same(actual: list[tuple], expected: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: widths differ: {x} vs {y}"
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {i} differs:\n  spark  {x}\n  oracle {y}"
