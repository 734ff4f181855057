"""Business overview: revenue growth, running totals, weekdays and yearly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushlake.functions.rules import safe_ratio


def monthly_revenue_growth(orders: DataFrame) -> DataFrame:
    """Orders, revenue and profit per month, with growth over the calendar month before."""
    monthly = (
        orders.where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("gross_profit").alias("gross_profit"),
        )
    )
    previous = monthly.select(
        F.add_months("order_month", 1).alias("order_month"), F.col("gross_revenue").alias("prev_month_revenue")
    )
    joined = monthly.join(previous, "order_month", "left")
    growth = F.try_divide(F.col("gross_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue"))
    return joined.select(
        "order_month",
        "orders",
        "gross_revenue",
        "gross_profit",
        "prev_month_revenue",
        F.when(F.col("prev_month_revenue") != 0, growth).alias("growth_rate"),
    )


def daily_revenue_running_total(orders: DataFrame) -> DataFrame:
    """Daily revenue, running total since the first day and trailing seven-day sum."""
    daily = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.coalesce(F.sum("gross_revenue"), F.lit(0.0)).alias("gross_revenue"))
    )
    # One row per calendar day: the whole series fits one partition at any data size.
    day_number = F.unix_date("order_date")
    running = Window.orderBy(day_number).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "order_date",
        "gross_revenue",
        F.sum("gross_revenue").over(running).alias("running_revenue"),
        F.sum("gross_revenue").over(trailing).alias("revenue_7d"),
    )


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per day of week (1 Sunday)."""
    agg = (
        orders.where(F.col("day_of_week").isNotNull())
        .groupBy("day_of_week")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("gross_revenue"), F.lit(0.0)).alias("gross_revenue"),
        )
    )
    return agg.withColumn("aov", safe_ratio(F.col("gross_revenue"), F.col("orders")))


def yearly_business_summary(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Traffic, orders, conversion, revenue, profit, order value and refunds per year."""
    s = (
        sessions.where(F.col("session_year").isNotNull())
        .groupBy(F.col("session_year").alias("year"))
        .agg(F.count_distinct("website_session_id").alias("sessions"))
    )
    o = (
        orders.where(F.col("order_year").isNotNull())
        .groupBy(F.col("order_year").alias("year"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("gross_profit").alias("gross_profit"),
        )
    )
    r = (
        refunds.where(F.col("refund_date").isNotNull())
        .groupBy(F.year("refund_date").cast("long").alias("year"))
        .agg(F.sum("refund_amount").alias("refund_amount"))
    )
    joined = s.join(o, "year", "full").join(r, "year", "full")
    sessions_n = F.coalesce(F.col("sessions"), F.lit(0).cast("long"))
    orders_n = F.coalesce(F.col("orders"), F.lit(0).cast("long"))
    revenue = F.coalesce(F.col("gross_revenue"), F.lit(0.0))
    return joined.select(
        "year",
        sessions_n.alias("sessions"),
        orders_n.alias("orders"),
        safe_ratio(orders_n, sessions_n).alias("conversion_rate"),
        revenue.alias("gross_revenue"),
        F.coalesce(F.col("gross_profit"), F.lit(0.0)).alias("gross_profit"),
        safe_ratio(revenue, sessions_n).alias("revenue_per_session"),
        safe_ratio(revenue, orders_n).alias("aov"),
        F.coalesce(F.col("refund_amount"), F.lit(0.0)).alias("refund_amount"),
    )
