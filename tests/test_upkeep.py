"""Clean tables, order tables and restored runs on small made-up rows and the test folders."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from plushlake.operators.history import version_history
from plushlake.operators.order_facts import order_facts
from plushlake.plans import upkeep
from plushlake.schemas import RAW_SCHEMAS, RAW_TABLES

T = "2014-01-05 09:00:00"


def _table(spark, name, rows):
    width = len(RAW_SCHEMAS[name].fields)
    return spark.createDataFrame([r + (None,) * (width - len(r)) for r in rows], RAW_SCHEMAS[name])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_each_row_gets_its_first_fault(spark, scratch):
    # Made-up rows, one or more per fault.
    rows = {
        "products": [(1, T, "a"), (2, "n/a", "b"), (None, T, "c"), (None, T, "c")],
        "website_sessions": [(1, T), (1, T), (1, T), (2, T, 5), (2, T, 6), (3, None)],
        "website_pageviews": [(1, T, 1, "/home"), (2, T, 2, "/home"), (3, T, None, None), (4, "", 1, "/home")],
        "shop_orders": [(1, T, 1, 9, 1), (2, T, 7, 9, 1), (3, T, 3, 9, 2)],
        "order_items": [(1, T, 1, 1), (2, T, 3, 1)],
        "order_item_refunds": [],
    }
    raw = {name: _table(spark, name, r) for name, r in rows.items()}
    counts = {(t, o): n for t, o, n in _rows(upkeep.clean_tables(spark, raw, scratch))}
    assert counts == {
        ("products", "accepted"): 1, ("products", "bad_time"): 1, ("products", "no_id"): 2,
        ("website_sessions", "accepted"): 2, ("website_sessions", "repeat"): 2, ("website_sessions", "conflict"): 2,
        ("website_pageviews", "accepted"): 2, ("website_pageviews", "orphan"): 1, ("website_pageviews", "bad_time"): 1,
        ("shop_orders", "accepted"): 1, ("shop_orders", "orphan"): 2,
        ("order_items", "accepted"): 1, ("order_items", "orphan"): 1,
    }


def test_version_history_shows_corrections_gaps_and_repeats(spark):
    # Made-up loads: order 1 is corrected, order 2 is missing once, a row without id stays.
    loads = {"a": [(1, 5.0), (2, 7.0), (None, None)], "b": [(1, 5.0), (1, 5.0), (None, None)], "c": [(1, 4.0), (2, 7.0), (None, None)]}
    df = spark.createDataFrame([(k, *r) for k, rs in loads.items() for r in rs], "loaded_at string, id long, price double")
    assert _rows(version_history(df)) == sorted(
        [(1, 5.0, "a", "c"), (1, 4.0, "c", None), (2, 7.0, "a", "b"), (2, 7.0, "c", None), (None, None, "a", None)], key=repr
    )


def test_order_facts_of_corrected_refunded_and_phone_orders(spark):
    # Made-up shop: order 1 was re-sent with a lower price, order 2 came by phone.
    orders = _table(spark, "shop_orders", [(1, T, 1, 9, 1, 2, 60.0, 20.0), (1, T, 1, 9, 1, 2, 50.0, 20.0), (2, "n/a", None, 8, 2, 1, 30.0, None), (None, T)])
    items = _table(spark, "order_items", [(1, T, 1, 1), (1, T, 1, 1), (2, T, 1, 2)])
    refunds = _table(spark, "order_item_refunds", [(1, T, 1, 1, 10.0), (1, T, 1, 1, 10.0), (2, T, 2, 1, None), (3, T, 9, 77, 5.0)])
    sessions = _table(spark, "website_sessions", [(1, T, 9, 0, "gsearch", "brand", None, None), (1, None, 9)])
    views = _table(spark, "website_pageviews", [(1, T, 1, "/home"), (2, "2014-01-05 09:01:00", 1, "/cart")])
    got = {r["order_id"]: r for r in order_facts(orders, items, refunds, sessions, views).collect()}
    assert set(got) == {1, 2}
    assert tuple(got[1])[1:4] == (dt.datetime(2014, 1, 5, 9), 9, 1)
    assert tuple(got[1])[6:] == ("/home", 2, 50.0, 10.0, 40.0, 20.0)
    assert tuple(got[2])[1:] == (None, 8, 2, None, None, None, 0, 30.0, 0.0, 30.0, None)


def test_cleaning_keeps_no_checkpoints(spark, scratch):
    # Made-up empty tables: what is kept of them would grow with their rows.
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = glob.glob(f"{kept}/rdd-*")
    upkeep.clean_tables(spark, {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in RAW_TABLES}, scratch)
    assert glob.glob(f"{kept}/rdd-*") == before
