"""Refunds beside their order as known at the time, against a search through all loads."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plushlake.operators.history import refunds_with_order_as_of
from plushlake.operators.ordering import with_last_known

LOADS = (
    "loaded_at string, order_id long, created_at string, website_session_id long, user_id long,"
    " primary_product_id long, items_purchased long, price_usd double, cogs_usd double"
)
REFUNDS = "order_item_refund_id long, order_id long, created_at timestamp, refund_amount double"
NULLS_LAST = lambda v: (v is None, 0 if v is None else v)


def as_of(refund, loads):
    """The order's columns beside one refund, by looking at every row of every load."""
    _, order_id, at, _ = refund
    held = [r for r in loads if order_id is not None and r[1] == order_id and at and dt.datetime.strptime(r[0], "%Y%m%d_%H%M") <= at]
    if not held:
        return (None,) * 6
    newest = [r for r in held if r[0] == max(h[0] for h in held)]
    best = min(newest, key=lambda r: (NULLS_LAST(r[7]), *map(NULLS_LAST, r[2:])))
    return (best[0], *best[4:])


@pytest.fixture(scope="module")
def rows():
    """Made-up loads and refunds; one order has most of them."""
    choose = random.Random(1)
    times = [dt.datetime(2015, m, 1, 8) for m in range(1, 7)]
    price = lambda: choose.choice([None, 10.0, 12.0, 12.0])
    loads = [
        (t.strftime("%Y%m%d_%H%M"), choose.choice([None, 1, 1, 1, *range(2, 40)]), choose.choice([None, "x", "y"]), None, choose.choice([None, 5, 6]), 1, 2, price(), price())
        for t in times for _ in range(60)
    ]
    when = lambda: choose.choice([None, *times, *[dt.datetime(2014, 12, 20) + dt.timedelta(hours=choose.randrange(5000)) for _ in range(9)]])
    refunds = [(i // 2, choose.choice([None, 1, 1, 1, 1, *range(2, 45)]), when(), choose.choice([None, 3.0])) for i in range(900)]
    return loads, refunds + refunds[:5]


def test_order_as_of_refund_equals_brute_force(spark, rows):
    loads, refunds = rows
    found = refunds_with_order_as_of(spark.createDataFrame(refunds, REFUNDS), spark.createDataFrame(loads, LOADS)).collect()
    expected = [(*r, *as_of(r, loads)) for r in refunds]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_a_worked_example(spark):
    loads = [("20150101_0800", 1, None, None, 7, 1, 1, 50.0, 20.0), ("20150201_0800", 1, None, None, 7, 1, 1, 45.0, 20.0)]
    refunds = [(i, 1, at, 5.0) for i, at in enumerate([dt.datetime(2015, 1, 1, 7, 59), dt.datetime(2015, 1, 31), dt.datetime(2015, 2, 1, 8), dt.datetime(2015, 9, 1)])]
    found = refunds_with_order_as_of(spark.createDataFrame(refunds, REFUNDS), spark.createDataFrame(loads, LOADS))
    assert {r["order_item_refund_id"]: r["price_usd"] for r in found.collect()} == {0: None, 1: 50.0, 2: 45.0, 3: 45.0}


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_last_known_value_crosses_ranges(spark, ranges):
    rows = [(1, i, i if i in (3, 400) else None) for i in range(600)] + [(2, i, None) for i in range(50)] + [(3, 5, 5), (3, 6, None)]
    df = spark.createDataFrame(rows, "g int, t int, v int").orderBy(F.rand(3))
    found = {(r["g"], r["t"]): r["v"] for r in with_last_known(df, "g", ["t"], "v", ranges).collect()}
    assert found == {(g, t): {2: None, 3: 5}[g] if g != 1 else None if t < 3 else 3 if t < 400 else 400 for g, t, _ in rows}
