"""Peaks of open sessions and waiting buyers, against direct counts and worked examples."""

import datetime as dt
import random

import pytest

from plushlake.operators.customers import second_order_curve
from plushlake.operators.open_sessions import peak_open_sessions

START = dt.datetime(2015, 1, 30, 22)


def views(spark, rows):
    return spark.createDataFrame(rows, "website_pageview_id long, created_at timestamp, website_session_id long, pageview_url string")


def peaks(df):
    return {r["day"]: (r["peak_sessions"], r["peak_at"]) for r in df.collect()}


def test_peaks_equal_a_count_of_every_second(spark):
    choose = random.Random(9)
    rows = []
    for session in range(80):
        first = START + dt.timedelta(seconds=choose.randrange(9000))
        for k in range(choose.randrange(1, 4)):
            rows.append((session * 10 + k, first + dt.timedelta(seconds=choose.randrange(600) * k), session, "/"))
    rows += [(5000, None, 3, "/"), (5001, START, None, "/"), *rows[:20]]
    spans = {}
    for _, at, session, _ in rows:
        if at and session is not None:
            first, last = spans.get(session, (at, at))
            spans[session] = min(first, at), max(last, at)
    expected = {}
    for s in range(4 * 3600):
        at = START + dt.timedelta(seconds=s)
        n = sum(first <= at <= last for first, last in spans.values())
        if n > expected.get(at.date(), (0,))[0]:
            expected[at.date()] = n, at
    assert peaks(peak_open_sessions(views(spark, rows).repartition(4))) == expected


def test_a_session_open_for_days_counts_on_each(spark):
    at = lambda day, hour: dt.datetime(2015, 1, day, hour)
    rows = [(1, at(1, 12), 1, "/"), (2, at(4, 0), 1, "/"), (3, at(3, 5), 2, "/"), (4, at(9, 23), 3, "/")]
    day = lambda d: dt.date(2015, 1, d)
    assert peaks(peak_open_sessions(views(spark, rows))) == {
        day(1): (1, at(1, 12)), day(2): (1, at(2, 0)), day(3): (2, at(3, 5)), day(4): (1, at(4, 0)), day(9): (1, at(9, 23)),
    }
    assert peak_open_sessions(views(spark, [])).count() == 0


def test_waiting_for_the_second_order(spark):
    day = lambda d, hour=0: dt.datetime(2015, 1, 1 + d, hour)
    # Five made-up buyers: second orders after 2, 2 and 5 days; one followed for 3 days, one for 10.
    orders = [(1, 1, day(0)), (2, 1, day(2, 5)), (3, 1, day(9)), (4, 2, day(1)), (5, 2, day(3)), (6, 3, day(0)), (7, 3, day(5)), (8, 4, day(7)), (9, 5, day(0)), (10, 6, day(10))]
    orders += [(2, 1, day(4)), (None, 5, day(1)), (11, None, day(1)), (12, 5, None)]
    df = spark.createDataFrame(orders, "order_id long, user_id long, created_at timestamp")
    rows = [tuple(r) for r in second_order_curve(df).orderBy("days").collect()]
    assert [r[:3] for r in rows] == [(2, 5, 2), (5, 2, 1)]
    assert [r[3] for r in rows] == pytest.approx([3 / 5, 3 / 5 * 1 / 2])
    assert second_order_curve(df.limit(0)).count() == 0
