"""Business rules on rows whose result was worked out by hand."""

from pyspark.sql import functions as F

from plushlake.functions import rules
from plushlake.functions.timestamps import parse_created_at
from plushlake.operators import customers

CHANNELS = [
    ("gsearch", "brand", "x", "gsearch_brand"),
    ("bsearch", "nonbrand", None, "bsearch_nonbrand"),
    ("gsearch", None, "x", "other"),
    ("gsearch", "pilot", None, "direct"),
    ("Gsearch", "brand", "x", "other"),
    ("socialbook", "pilot", None, "socialbook"),
    ("NULL", "NULL", "x", "direct"),
    (None, None, "x", "other"),
    (None, None, None, "direct"),
]
STEPS = [
    ("/home", "landing"), ("/lander-3", "landing"), ("/lander-6", "other"), ("/products", "products"), ("/products?sort=price", "other"),
    ("/the-birthday-sugar-panda", "product_detail"), ("/cart", "cart"), ("/cart/", "other"), ("/shipping", "shipping"),
    ("/billing-2", "billing"), ("/Billing", "other"), ("/thank-you-for-your-order", "converted"), (None, "other"),
]
TIMES = [("2012-03-19", True), ("2012-03-19 10:20:30", True), ("2012-03-19T10:20:30", True), ("2012-03-19\n", False), ("2012-02-30", False), ("", False)]


def results(spark, rows, columns, rule):
    return [r["found"] for r in spark.createDataFrame(rows, columns).select(rule.alias("found")).collect()]


def test_channels(spark):
    rule = rules.channel(F.col("source"), F.col("campaign"), F.col("referer"))
    assert results(spark, CHANNELS, "source string, campaign string, referer string, expected string", rule) == [r[-1] for r in CHANNELS]


def test_funnel_steps(spark):
    assert results(spark, STEPS, "url string, expected string", rules.funnel_step(F.col("url"))) == [r[-1] for r in STEPS]


def test_times(spark):
    assert results(spark, TIMES, "time string, expected boolean", parse_created_at(F.col("time")).isNotNull()) == [r[-1] for r in TIMES]


def test_repeated_orders_and_sessions_count_once(spark):
    # Made-up rows: order 2 comes again later under another buyer, session 5 too.
    orders = spark.createDataFrame(
        [(1, 7, 1, "2014-01-01"), (2, 7, 9, "2014-01-03"), (2, 8, 1, "2014-01-04"), (3, 8, 1, "2014-01-05")],
        "order_id long, user_id long, website_session_id long, created_at string",
    ).withColumn("created_at", F.to_timestamp("created_at"))
    found = customers.days_between_orders(orders).collect()
    assert [tuple(r) for r in found] == [(7, 2, 1, 2.0)]
    sessions = orders.select(F.col("order_id").alias("website_session_id"), "user_id", "created_at")
    assert [tuple(r) for r in customers.repeat_session_gap(sessions).collect()] == [(7, 1, 2, 2.0)]
    # Order 2's first row names an unknown session, so its second one counts.
    waited = customers.time_to_order(orders, sessions.where("website_session_id = 1"))
    assert {r["order_id"]: r["seconds_to_order"] for r in waited.collect()} == {1: 0, 2: 3 * 86400, 3: 4 * 86400}
