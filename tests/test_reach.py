"""Distinct visitors from stored daily sketches, against sets of users."""

import datetime as dt
import random

import pytest

from plushlake.operators import reach
from plushlake.plans.analytics import store_daily_visitors

DAY = dt.date(2015, 1, 1)


def staged(spark, rows):
    return spark.createDataFrame([(u, d, c) for u, d, c in rows], "user_id long, session_date date, channel string")


def users(rows, day, longest, shortest=0, channel="all"):
    first, last = day - dt.timedelta(days=longest), day - dt.timedelta(days=shortest)
    return {u for u, d, c in rows if u is not None and d and first <= d <= last and channel in (c, "all")}


@pytest.fixture(scope="module")
def visits():
    """Made-up visits with a gap of two months, users on several days and one who comes all the time."""
    choose = random.Random(3)
    days = [*range(40), *range(100, 130)]
    rows = [(choose.randrange(300), DAY + dt.timedelta(days=choose.choice(days)), choose.choice(["ads", "mail"])) for _ in range(2000)]
    return rows + [(7, DAY + dt.timedelta(days=d), "ads") for d in range(130)] + [(None, DAY, "ads"), (9, None, "ads")]


def test_small_counts_are_exact(spark, visits):
    found = reach.rolling_reach(reach.daily_visitors(staged(spark, visits)))
    rows = found.collect()
    assert len(rows) == 130 * 3 and found.columns == ["day", "channel", "visitors_1d", "visitors_7d", "visitors_28d", "returning_28d"]
    for day, channel, *counts in rows:
        of = lambda *days: users(visits, day, *days, channel=channel)
        assert counts == [len(of(0)), len(of(6)), len(of(27)), len(of(27) & of(55, 28))], (day, channel)


def test_large_counts_are_close(spark):
    many = spark.range(600_000).selectExpr("id % 400000 AS user_id", "date_add(DATE '2015-01-01', CAST(id % 40 AS INT)) AS session_date", "'ads' AS channel")
    summaries = reach.daily_visitors(many).cache()
    last = {r["channel"]: r for r in reach.rolling_reach(summaries).where("day = '2015-02-09'").collect()}
    exact = many.where("session_date > '2015-01-12'").select("user_id").distinct().count()
    assert last["ads"]["visitors_28d"] == pytest.approx(exact, rel=0.02) and last["all"] [2:] == last["ads"][2:]
    assert reach.visitors_between(summaries, "2015-01-01", "2015-02-09") == pytest.approx(400_000, rel=0.02)


def test_new_days_leave_stored_summaries_alone(spark, visits, scratch):
    early = [v for v in visits if v[1] and v[1] < DAY + dt.timedelta(days=30)]
    store_daily_visitors(staged(spark, early), f"{scratch}/store")
    before = {(r["day"], r["channel"]): bytes(r["visitors"]) for r in spark.read.parquet(f"{scratch}/store").collect()}
    summaries = store_daily_visitors(staged(spark, visits), f"{scratch}/store")
    after = {(r["day"], r["channel"]): bytes(r["visitors"]) for r in summaries.collect()}
    assert before.items() <= after.items() and len(after) > len(before)
    assert reach.visitors_between(summaries, "2015-01-05", "2015-03-01", ["mail"]) == len(users(visits, dt.date(2015, 3, 1), 55, channel="mail"))
    assert store_daily_visitors(staged(spark, visits), f"{scratch}/store").count() == len(after)


def test_no_visits(spark):
    assert reach.rolling_reach(reach.daily_visitors(staged(spark, []))).count() == 0
