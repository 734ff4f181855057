"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from functools import lru_cache

import duckdb
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from plushlake.functions import rules

RAW_VIEWS = (
    "products",
    "website_sessions",
    "website_pageviews",
    "shop_orders",
    "order_items",
    "order_item_refunds",
)


@lru_cache
def labelled(root: str) -> dict[str, str]:
    """Sessions with their channel and pageviews with their funnel step, as files.

    Both rules have tests of their own, on rows worked out by hand.
    """
    spark, folder = SparkSession.getActiveSession(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    labels = {
        "website_sessions": ("channel", rules.channel(F.col("utm_source"), F.col("utm_campaign"), F.col("http_referer"))),
        "website_pageviews": ("funnel_step", rules.funnel_step(F.col("pageview_url"))),
    }
    for name, (column, rule) in labels.items():
        spark.read.parquet(f"{root}/{name}.parquet").withColumn(column, rule).write.parquet(f"{folder}/{name}")
    return {name: f"{folder}/{name}/*.parquet" for name in labels}


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_VIEWS:
        path = labelled(root).get(name, os.path.join(root, f"{name}.parquet"))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(df, root: str, sql: str, float_cols_rel: float = 1e-9) -> None:
    """Spark rows equal DuckDB rows as multisets, columns by name, floats within tolerance."""
    _assert_rows(df, *duckdb_rows(root, sql), float_cols_rel)


def assert_same_frames(df, other) -> None:
    """Two Spark results are equal in the same way."""
    _assert_rows(df, other.columns, [tuple(r) for r in other.collect()])


def _assert_rows(df, cols: list[str], expected: list[tuple], float_cols_rel: float = 1e-9) -> None:
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    float_idx = {
        i for i, r in enumerate(zip(*actual)) if any(isinstance(v, float) for v in r)
    } if actual else set()
    def key(row):
        return tuple(
            (0, "") if v is None else (1, f"{v:.4f}" if i in float_idx and isinstance(v, (int, float)) else str(v))
            for i, v in enumerate(row)
        )
    actual.sort(key=key)
    expected.sort(key=key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, rel=float_cols_rel) for x, y in zip(a, e)), (a, e)
