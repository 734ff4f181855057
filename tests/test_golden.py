"""Hand-derived golden rows: small made-up shop tables and the marts they must give."""

import datetime as dt

import pytest

from plushlake.operators import marts, staging
from plushlake.schemas import RAW_SCHEMAS

D = dt.date


# Made-up raw rows, chosen to exercise each business rule once.
PRODUCTS = [(1, "2012-03-19 08:00:00", "Alpha"), (2, "2013-01-06 13:00:00", "Beta"),
            (3, "2013-12-12 09:00:00", "Gamma"), (5, "2014-01-02 10:00:00", "Delta")]
SESSIONS = [
    (1, "2014-01-05 09:00:00", 10, 0, "gsearch", "nonbrand", "ad1", "desktop", "g.example"),
    (2, "2014-01-05 10:00:00", 10, 0, "gsearch", "nonbrand", "ad1", "desktop", "g.example"),
    (3, "2014-01-31 23:50:00", 11, 1, "gsearch", "brand", "ad2", "mobile", "g.example"),
    (4, "2014-01-07 12:00:00", 12, 0, "bsearch", "brand", "ad3", "desktop", "b.example"),
    (5, "2014-01-08 12:00:00", 13, 0, "bsearch", "nonbrand", "ad4", "desktop", "b.example"),
    (6, "2014-01-09 12:00:00", 14, 0, "socialbook", "pilot", "ad5", "mobile", None),
    (7, "2014-01-10 12:00:00", 15, None, None, None, None, None, None),
    (8, "2014-01-11 12:00:00", 16, 0, None, None, None, "desktop", "g.example"),
    (9, "2014-01-12 12:00:00", 17, 0, "NULL", "NULL", "NULL", "desktop", "g.example"),
    (10, "garbage", 18, 0, "gsearch", "pilot", "ad1", "desktop", "g.example"),
]
ORDERS = [
    (100, "2014-01-05 09:10:00", 1, 10, 1, 2, 110.0, 44.0),
    (101, "2014-01-05 09:40:00", 1, 10, 1, 1, 50.0, 20.0),
    (102, "2014-02-01 00:05:00", 3, 11, 2, 1, 60.0, 24.0),
    (103, "2014-02-02 12:00:00", 99, 19, 5, 1, 0.0, 10.0),
]
ITEMS = [
    (1000, "2014-01-05 09:10:00", 100, 1, 1, 50.0, 20.0),
    (1001, "2014-01-05 09:10:00", 100, 2, 0, 60.0, 24.0),
    (1002, "2014-01-05 09:40:00", 101, 1, 1, 50.0, 20.0),
    (1003, "2014-02-01 00:05:00", 102, 2, 1, 60.0, 24.0),
    (1004, "2014-02-02 12:00:00", 103, 5, None, 0.0, 10.0),
]
REFUNDS = [
    (1, "2014-01-20 12:00:00", 1000, 100, 50.0),
    (2, "2014-02-03 12:00:00", 1001, 100, 60.0),
    (3, "2014-02-04 12:00:00", 1002, 101, 50.0),
    (4, "2014-01-25 12:00:00", 9999, 100, 5.0),
]


def _df(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def _build(spark, orders=ORDERS, items=ITEMS, sessions=SESSIONS):
    o = staging.stg_orders(_df(spark, "shop_orders", orders))
    p = staging.stg_products(_df(spark, "products", PRODUCTS))
    i = staging.stg_order_items(_df(spark, "order_items", items))
    r = staging.stg_order_item_refunds(_df(spark, "order_item_refunds", REFUNDS))
    s = staging.stg_sessions(_df(spark, "website_sessions", sessions))
    return {
        "mart_daily_orders": marts.mart_daily_orders(o, p),
        "mart_product_items": marts.mart_product_items(marts.monthly_product_sales(i, p), marts.monthly_product_refunds(r, i)),
        "mart_traffic_summary": marts.mart_traffic_summary(s, o),
    }


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_golden_daily_orders(spark):
    got = _rows(_build(spark)["mart_daily_orders"])
    assert got == sorted([
        (D(2014, 1, 5), D(2014, 1, 1), 2014, 1, "Alpha", "Mr. Fuzzy", 2, 1, 1, 160.0, 64.0, 96.0, 0.6, 80.0),
        (D(2014, 2, 1), D(2014, 2, 1), 2014, 2, "Beta", "Love Bear", 1, 0, 1, 60.0, 24.0, 36.0, 0.6, 60.0),
        (D(2014, 2, 2), D(2014, 2, 1), 2014, 5, "Delta", "Mini Bear", 1, 0, 1, 0.0, 10.0, -10.0, None, 0.0),
    ], key=repr)


def test_golden_product_items(spark):
    got = _rows(_build(spark)["mart_product_items"])
    assert got == sorted([
        (D(2014, 1, 1), 1, "Alpha", "Mr. Fuzzy", 2, 100.0, 60.0, 1, 50.0),
        (D(2014, 1, 1), 2, "Beta", "Love Bear", 1, 60.0, 36.0, 0, 0.0),
        (D(2014, 2, 1), 2, "Beta", "Love Bear", 1, 60.0, 36.0, 1, 60.0),
        (D(2014, 2, 1), 5, "Delta", "Mini Bear", 1, 0.0, -10.0, 0, 0.0),
    ], key=repr)


def test_golden_traffic_summary(spark):
    got = _rows(_build(spark)["mart_traffic_summary"])
    jan = D(2014, 1, 1)
    assert got == sorted([
        (jan, 2014, "gsearch", "nonbrand", "gsearch_nonbrand", "desktop", "new", 2, 1, 2, 160.0, 1.0),
        (jan, 2014, "gsearch", "brand", "gsearch_brand", "mobile", "returning", 1, 1, 1, 60.0, 1.0),
        (jan, 2014, "bsearch", "brand", "bsearch_brand", "desktop", "new", 1, 1, 0, None, 0.0),
        (jan, 2014, "bsearch", "nonbrand", "bsearch_nonbrand", "desktop", "new", 1, 1, 0, None, 0.0),
        (jan, 2014, "socialbook", "pilot", "socialbook", "mobile", "new", 1, 1, 0, None, 0.0),
        (jan, 2014, "direct", "none", "direct", "unknown", "returning", 1, 1, 0, None, 0.0),
        (jan, 2014, "direct", "none", "other", "desktop", "new", 1, 1, 0, None, 0.0),
        (jan, 2014, "NULL", "NULL", "direct", "desktop", "new", 1, 1, 0, None, 0.0),
        (None, None, "gsearch", "pilot", "other", "desktop", "new", 1, 1, 0, None, 0.0),
    ], key=repr)


def _with(rows, key, index, value):
    return [tuple(value if (r[0] == key and i == index) else v for i, v in enumerate(r)) for r in rows]


def test_repeated_order_adds_to_revenue_not_to_counts(spark):
    daily = _rows(_build(spark, orders=ORDERS + [ORDERS[1]])["mart_daily_orders"])
    first = [r for r in daily if r[3] == 1][0]
    assert first[6] == 2 and first[9] == 210.0


def test_unparseable_item_or_refund_time_fails_when_its_date_is_read(spark):
    items = staging.stg_order_items(_df(spark, "order_items", _with(ITEMS, 1003, 1, "garbage")))
    with pytest.raises(Exception, match="unparseable created_at"):
        items.select("item_month").collect()
    refunds = staging.stg_order_item_refunds(
        _df(spark, "order_item_refunds", _with(REFUNDS, 2, 1, "garbage"))
    )
    with pytest.raises(Exception, match="unparseable created_at"):
        refunds.select("refund_date").collect()


def test_staged_products_carry_a_fixed_label(spark):
    rows = _rows(staging.stg_products(_df(spark, "products", [*PRODUCTS, (None, "2014-02-30", " x "), (9, None, None)])))
    assert [(r[0], r[2], r[3]) for r in rows if r[0] is None or r[0] > 3] == [(5, "Delta", "Mini Bear"), (9, None, "Mini Bear"), (None, " x ", "Mini Bear")]
    assert {r[0]: r[1] for r in rows}[3] == dt.datetime(2013, 12, 12, 9) and {r[0]: r[1] for r in rows}[None] is None
