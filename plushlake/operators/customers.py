"""Buyer and visitor behaviour: value, cohorts, repeat purchases and first touches.

A shared account may hold a large share of sessions or orders.  Per-user results are therefore
aggregates, which combine before the shuffle, or joins that spread a user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushlake.functions.rules import safe_ratio
from plushlake.operators.joins import spread_join
from plushlake.operators.ordering import earliest, with_previous


def _seconds_between(later: str, earlier: str):
    return F.unix_timestamp(F.col(later)) - F.unix_timestamp(F.col(earlier))


def customer_value(orders: DataFrame) -> DataFrame:
    """Per buyer: distinct orders, first and last order time, revenue, repeat flag."""
    agg = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.sum("gross_revenue").alias("total_revenue"),
    )
    return agg.withColumn("is_repeat_buyer", F.col("orders") >= 2)


def _known_orders(orders: DataFrame) -> DataFrame:
    return orders.where(
        F.col("user_id").isNotNull() & F.col("order_id").isNotNull() & F.col("created_at").isNotNull()
    )


def repeat_purchase_by_cohort(orders: DataFrame) -> DataFrame:
    """Share of buyers from each first-order month who placed at least two orders."""
    buyers = _known_orders(orders).groupBy("user_id").agg(
        F.trunc(F.to_date(F.min("created_at")), "month").alias("cohort_month"),
        F.count_distinct("order_id").alias("orders"),
    )
    agg = buyers.groupBy("cohort_month").agg(
        F.count("user_id").alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
    )
    return agg.select(
        "cohort_month", "buyers", "repeat_buyers", safe_ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate")
    )


def visitor_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Of users first seen in a month, how many have a session each later month."""
    active = (
        sessions.where(F.col("user_id").isNotNull() & F.col("session_month").isNotNull())
        .select("user_id", "session_month")
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("session_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("user_id").alias("cohort_size"))
    months_since = F.months_between(F.col("session_month"), F.col("cohort_month")).cast("long")
    per_month = (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("user_id").alias("active_users"))
    )
    return per_month.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_users",
        "cohort_size",
        safe_ratio(F.col("active_users"), F.col("cohort_size")).alias("retention"),
    )


def days_between_orders(orders: DataFrame) -> DataFrame:
    """Each repeat order with the same buyer's previous order and the days between them."""
    known = _known_orders(orders)
    # A repeated order counts once, as its earliest row has it.
    distinct_orders = known.groupBy("order_id").agg(F.min(F.struct("created_at", "user_id")).alias("f")).select("order_id", "f.*")
    linked = with_previous(distinct_orders, ["user_id"], "created_at", "order_id", [])
    return linked.where(F.col("prev_order_id").isNotNull()).select(
        "user_id",
        "order_id",
        "prev_order_id",
        (_seconds_between("created_at", "prev_created_at") / F.lit(86400.0)).alias("days_since_prev"),
    )


def _distinct_dated_sessions(sessions: DataFrame) -> DataFrame:
    return (
        sessions.where(
            F.col("user_id").isNotNull()
            & F.col("website_session_id").isNotNull()
            & F.col("created_at").isNotNull()
        )
        .groupBy("website_session_id")
        .agg(F.min(F.struct("created_at", "user_id")).alias("f"))
        .select("website_session_id", "f.*")
    )


def repeat_session_gap(sessions: DataFrame) -> DataFrame:
    """Per returning visitor: first and second session and the days between them."""
    in_order = Window.partitionBy("user_id").orderBy("created_at", "website_session_id")
    # Spark drops all but two rows of each user before the shuffle.
    early = _distinct_dated_sessions(sessions).withColumn("nth", F.row_number().over(in_order)).where("nth <= 2")
    session = F.struct("nth", "website_session_id", "created_at")
    pair = early.groupBy("user_id").agg(F.min(session).alias("first"), F.max(session).alias("second"))
    return pair.where("second.nth = 2").select(
        "user_id",
        F.col("first.website_session_id").alias("first_session_id"),
        F.col("second.website_session_id").alias("second_session_id"),
        (_seconds_between("second.created_at", "first.created_at") / F.lit(86400.0)).alias("gap_days"),
    )


def first_touch_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Credit buyers' orders and revenue to the channel of each user's first session."""
    dated = sessions.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    first = dated.groupBy("user_id").agg(
        earliest([F.col("created_at"), F.col("website_session_id")], [F.col("channel")]).alias("f")
    ).select("user_id", F.col("f.channel").alias("first_channel"))
    users = first.groupBy("first_channel").agg(F.count("user_id").alias("users"))
    user_orders = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "order_id")
        .agg(F.sum("gross_revenue").alias("gross_revenue"))
    )
    bought = (
        user_orders.join(first, "user_id")
        .groupBy("first_channel")
        .agg(
            F.count_distinct("user_id").alias("buyers"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("gross_revenue").alias("gross_revenue"),
        )
    )
    joined = users.join(bought, "first_channel", "left")
    return joined.select(
        "first_channel",
        "users",
        F.coalesce(F.col("buyers"), F.lit(0).cast("long")).alias("buyers"),
        F.coalesce(F.col("orders"), F.lit(0).cast("long")).alias("orders"),
        F.coalesce(F.col("gross_revenue"), F.lit(0.0)).alias("gross_revenue"),
    )


def sessions_before_first_order(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """How many sessions buyers had up to and including their first order's time."""
    first = _known_orders(orders).groupBy("user_id").agg(
        earliest([F.col("created_at"), F.col("order_id")], []).alias("f")
    ).select("user_id", F.col("f.k0").alias("first_order_at"))
    dated = sessions.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", "website_session_id", F.col("created_at").alias("session_at")
    )
    counted = (
        spread_join(dated, first, "user_id", "website_session_id")
        .where(F.col("session_at") <= F.col("first_order_at"))
        .groupBy("user_id")
        .agg(F.count_distinct("website_session_id").alias("n"))
    )
    per_buyer = first.join(counted, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("sessions_until_order")
    )
    dist = per_buyer.groupBy("sessions_until_order").agg(F.count("user_id").alias("buyers"))
    # The distribution has one row per distinct session count, so one partition holds it.
    total = F.sum("buyers").over(Window.partitionBy())
    return dist.select("sessions_until_order", "buyers", safe_ratio(F.col("buyers"), total).alias("share"))


def time_to_order(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Seconds from the start of an order's session to the order.

    Of an order's rows whose session is known, the earliest counts.
    """
    o = orders.where("order_id is not null and website_session_id is not null and created_at is not null")
    o = o.groupBy("order_id", "website_session_id").agg(F.min("created_at").alias("ordered_at"))
    s = (
        sessions.where(F.col("website_session_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("website_session_id")
        .agg(F.min("created_at").alias("started_at"))
    )
    first = F.min(F.struct("ordered_at", "website_session_id", "started_at")).alias("f")
    return o.join(s, "website_session_id").groupBy("order_id").agg(first).select(
        "order_id",
        "f.website_session_id",
        (F.unix_timestamp("f.ordered_at") - F.unix_timestamp("f.started_at")).cast("long").alias("seconds_to_order"),
    )


def second_order_curve(orders: DataFrame) -> DataFrame:
    """Share of buyers still waiting with their second order, by whole days since the first.

    A buyer without a second order counts as waiting up to the newest order of all, and no longer:
    later nobody knows (the product-limit estimate of Kaplan and Meier).  One row per number of days
    after which some buyer's second order came.
    """
    # A repeated order counts once, as its earliest row has it.
    known = _known_orders(orders).groupBy("order_id").agg(F.min(F.struct("created_at", "user_id")).alias("f")).select("order_id", "f.*")
    place = F.struct("created_at", "order_id")
    first = known.groupBy("user_id").agg(F.min(place).alias("first"))
    buyers = spread_join(known, first, "user_id", "order_id").groupBy("user_id").agg(
        F.min("first.created_at").alias("first_at"), F.min(F.when(place > F.col("first"), F.col("created_at"))).alias("second_at")
    )
    end = F.coalesce("second_at", known.agg(F.max("created_at")).scalar())
    days = F.floor((F.unix_timestamp(end) - F.unix_timestamp("first_at")) / 86400)
    per_day = buyers.groupBy(days.alias("days")).agg(F.count("*").alias("buyers"), F.count("second_at").alias("second_orders"))
    # One row per day of the shop's age from here on, however many buyers there are.
    curve = per_day.withColumn("waiting", F.sum("buyers").over(Window.orderBy(F.desc("days")))).where("second_orders > 0")
    still = F.product(1 - F.col("second_orders") / F.col("waiting")).over(Window.orderBy("days"))
    return curve.select("days", "waiting", "second_orders", still.alias("share_waiting"))
