"""Approximate reports: distinct visitors and buyers, order-value and duration quantiles.

Sketches (theta for distinct counts, Greenwald-Khanna for quantiles) merge before the shuffle,
so each group costs a fixed-size buffer however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushlake.operators.funnel import session_duration

# Log2 of the values a distinct-count sketch keeps: counts up to about 16,000 are exact, larger
# ones have a standard error of 0.8%.
SKETCH_SIZE = 14
# Quantile sketch accuracy: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per non-NULL ``group``, in one pass."""
    known = rows.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    sketch = F.theta_sketch_agg(value, SKETCH_SIZE)
    return known.groupBy(group).agg(F.theta_sketch_estimate(sketch).alias(name))


def approx_monthly_unique_users(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated distinct visitors and buyers per month with sessions."""
    visitors = approx_distinct_per_group(
        sessions.select(F.col("session_month").alias("month"), "user_id"), "month", "user_id", "visitors"
    )
    buyers = approx_distinct_per_group(
        orders.select(F.col("order_month").alias("month"), "user_id"), "month", "user_id", "buyers"
    )
    return visitors.join(buyers, "month", "left").select(
        "month", "visitors", F.coalesce(F.col("buyers"), F.lit(0).cast("long")).alias("buyers")
    )


ORDER_VALUE_QUANTILES = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p99", 0.99))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Order value quartiles and 90th and 99th percentiles per month (actual order values)."""
    known = orders.where(F.col("order_month").isNotNull() & F.col("gross_revenue").isNotNull())
    agg = known.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("gross_revenue", [q for _, q in ORDER_VALUE_QUANTILES], accuracy).alias("_q"),
    )
    return agg.select(
        "order_month", "orders", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(ORDER_VALUE_QUANTILES)]
    )


def approx_session_duration_quantiles(
    pageviews: DataFrame, sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median and 90th percentile session duration per month and channel."""
    durations = session_duration(pageviews).select("website_session_id", "duration_seconds")
    attributes = (
        sessions.where(F.col("website_session_id").isNotNull() & F.col("session_month").isNotNull())
        .groupBy("website_session_id")
        .agg(F.min(F.struct("created_at", "session_month", "channel")).alias("s"))
        .select("website_session_id", F.col("s.session_month").alias("session_month"), F.col("s.channel").alias("channel"))
    )
    joined = durations.join(attributes, "website_session_id")
    agg = joined.groupBy("session_month", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "session_month",
        "channel",
        "sessions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )
