"""Properties of the marts on random small shop tables (made up by Hypothesis)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plushlake.operators import marts, staging
from plushlake.schemas import RAW_SCHEMAS

TIMES = st.one_of(
    st.none(),
    st.sampled_from(["2014-01-05 09:00:00", "2014-01-06", "2014-02-01T00:05:00", "garbage", "2013-02-30 10:00:00"]),
)
MONEY = st.one_of(st.none(), st.sampled_from([0.0, 49.99, 59.99, -10.0, 29.99]))
PRODUCTS = [(1, "2012-03-19 08:00:00", "A"), (2, "2013-01-06 13:00:00", "B"), (3, None, "C")]


@st.composite
def orders(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for i in range(n):
        rows.append(
            (
                i,
                draw(TIMES),
                draw(st.one_of(st.none(), st.integers(0, 8))),
                draw(st.one_of(st.none(), st.integers(0, 5))),
                draw(st.one_of(st.none(), st.integers(1, 4))),
                draw(st.one_of(st.none(), st.integers(1, 2))),
                draw(MONEY),
                draw(MONEY),
            )
        )
    return rows


@st.composite
def sessions(draw):
    n = draw(st.integers(min_value=1, max_value=20))
    sources = st.one_of(st.none(), st.sampled_from(["gsearch", "bsearch", "socialbook", "NULL", "Gsearch"]))
    campaigns = st.one_of(st.none(), st.sampled_from(["brand", "nonbrand", "pilot", "NULL"]))
    return [
        (i, draw(TIMES), draw(st.one_of(st.none(), st.integers(0, 5))), draw(st.one_of(st.none(), st.integers(0, 1))),
         draw(sources), draw(campaigns), None, draw(st.one_of(st.none(), st.sampled_from(["desktop", "mobile"]))),
         draw(st.one_of(st.none(), st.just("g.example"))))
        for i in range(n)
    ]


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-6))


@SETTINGS
@given(rows=orders())
def test_daily_mart_adds_up_to_staged_orders_when_ids_are_unique(spark, rows):
    o = staging.stg_orders(spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"]))
    p = staging.stg_products(spark.createDataFrame(PRODUCTS, RAW_SCHEMAS["products"]))
    daily = marts.mart_daily_orders(o, p)
    got = daily.agg({"gross_revenue": "sum", "total_orders": "sum", "gross_profit": "sum"}).first()
    want = o.agg({"gross_revenue": "sum", "order_id": "count", "gross_profit": "sum"}).first()
    assert _close(got["sum(gross_revenue)"], want["sum(gross_revenue)"])
    assert _close(got["sum(gross_profit)"], want["sum(gross_profit)"])
    assert got["sum(total_orders)"] == want["count(order_id)"]


@SETTINGS
@given(s_rows=sessions(), o_rows=orders())
def test_traffic_mart_counts_every_session_once_when_ids_are_unique(spark, s_rows, o_rows):
    s = staging.stg_sessions(spark.createDataFrame(s_rows, RAW_SCHEMAS["website_sessions"]))
    o = staging.stg_orders(spark.createDataFrame(o_rows, RAW_SCHEMAS["shop_orders"]))
    traffic = marts.mart_traffic_summary(s, o)
    assert traffic.agg({"sessions": "sum"}).first()[0] == len(s_rows)
    matched = {r[2] for r in o_rows if r[2] is not None and r[2] < len(s_rows)}
    orders_matched = sum(1 for r in o_rows if r[2] in matched)
    assert traffic.agg({"orders": "sum"}).first()[0] == orders_matched
