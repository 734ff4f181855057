"""One wide row per order, as the base table for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushlake.operators import staging
from plushlake.operators.funnel import landing_pages


def smallest_rows(rows: DataFrame, key: str, first: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL ``key``: the smallest by ``first``, then by all columns; NULLs come last."""
    order = [*first, *[c for c in rows.columns if c not in first]]
    rank = F.struct(*[part for c in order for part in (F.col(c).isNull(), F.col(c))])
    row = F.min_by(F.struct(*rows.columns), rank).alias("row")
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(row).select("row.*")


def order_facts(
    orders: DataFrame, items: DataFrame, refunds: DataFrame, sessions: DataFrame, pageviews: DataFrame
) -> DataFrame:
    """Every order with its session, items, refunds and profit after refunds, from the raw tables.

    Of an order's rows the one with the lowest price counts.  Repeated item and refund rows
    count once; refunds of unknown orders appear nowhere.
    """
    order = staging.stg_orders(smallest_rows(orders, "order_id", ["price_usd"]))
    session = staging.stg_sessions(smallest_rows(sessions, "website_session_id"))
    item_counts = items.distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    refunded = refunds.distinct().groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refund_amount"))
    net = F.col("gross_revenue") - F.col("refund_amount")
    return (
        order.join(session.select("website_session_id", "channel", "device_type"), "website_session_id", "left")
        .join(landing_pages(staging.stg_pageviews(pageviews)), "website_session_id", "left")
        .join(item_counts, "order_id", "left")
        .join(refunded, "order_id", "left")
        .fillna({"items": 0, "refund_amount": 0.0})
        .select(
            "order_id",
            F.col("created_at").alias("ordered_at"),
            "user_id",
            "primary_product_id",
            "channel",
            "device_type",
            "landing_page",
            "items",
            "gross_revenue",
            "refund_amount",
            net.alias("net_revenue"),
            (net - F.col("cogs")).alias("net_profit"),
        )
    )
