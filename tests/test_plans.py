"""Physical plans: dimension broadcast, pruned scans, no Python in the hot path, and results
that do not depend on how the input is partitioned."""

import os

import pytest

from plushlake.operators import marts, staging
from plushlake.plans import marts as mart_plans
from plushlake.plans import reports
from plushlake.session import configure_session
from plushlake.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_orders_broadcasts_the_size_checked_product_list(spark, sf001):
    raw = RawTables(spark, sf001)
    df = marts.mart_daily_orders(staging.stg_orders(raw.orders), staging.stg_products(raw.products))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_the_columns_a_query_uses(spark, sf001):
    raw = RawTables(spark, sf001)
    df = marts.mart_traffic_summary(staging.stg_sessions(raw.sessions), staging.stg_orders(raw.orders))
    plan = _plan(df)
    # Orders: only the id, session and price are read; cost, user and product are pruned.
    orders_scan = [line for line in plan.splitlines() if "shop_orders" in line and "ReadSchema" in line]
    assert orders_scan and all("cogs_usd" not in s and "primary_product_id" not in s for s in orders_scan)
    assert "PushedFilters: [IsNotNull(website_session_id)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        mart_plans.mart_daily_orders,
        mart_plans.mart_traffic_summary,
        reports.page_transitions,
        reports.session_funnel_flags,
        reports.first_touch_attribution,
        reports.late_arrivals,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_evaluation_or_cartesian_products(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_results_do_not_depend_on_input_partitioning(spark, odd):
    raw = RawTables(spark, odd)

    def run(parts):
        orders = staging.stg_orders(raw.orders.repartition(parts))
        sessions = staging.stg_sessions(raw.sessions.repartition(parts))
        daily = marts.mart_daily_orders(orders, staging.stg_products(raw.products))
        traffic = marts.mart_traffic_summary(sessions, orders)
        return (
            sorted(map(tuple, daily.collect()), key=repr),
            sorted(map(tuple, traffic.collect()), key=repr),
        )

    one, many = run(1), run(13)
    for a, b in zip(one, many):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert all(
                (u == v) or (isinstance(u, float) and v is not None and abs(u - v) <= 1e-9 * max(1.0, abs(u)))
                for u, v in zip(x, y)
            ), (x, y)


def test_staging_keeps_every_row(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = RawTables(spark, root)
    for name, (table, model) in staging.STAGING_MODELS.items():
        assert model(raw.table(table)).count() == raw.table(table).count(), name


def test_tasks_read_small_parts_unless_the_session_says_otherwise(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        spark.conf.unset(name)
        assert configure_session(spark).conf.get(name) == "16m"
        spark.conf.set(name, "32m")
        assert configure_session(spark).conf.get(name) == "32m"
    finally:
        spark.conf.set(name, before)
