"""The three published marts and the monthly building blocks of the product mart.

Marts aggregate staged tables.  Repeated raw rows add to sums but never to distinct counts,
and NULL is a group value like any other, exactly as SQL ``GROUP BY`` treats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushlake.functions.rules import safe_ratio
from plushlake.operators.joins import null_safe_join

DAILY_ORDERS_KEYS = (
    "order_date",
    "order_month",
    "order_year",
    "primary_product_id",
    "product_name",
    "product_short_name",
)
PRODUCT_ITEMS_KEYS = ("item_month", "product_id", "product_name", "product_short_name")
TRAFFIC_KEYS = (
    "session_month",
    "session_year",
    "utm_source",
    "utm_campaign",
    "channel",
    "device_type",
    "visitor_type",
)


def _product_names(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "product_short_name")


def join_orders_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with the names of their primary product; unknown or NULL products get NULLs."""
    names = _product_names(products)
    return orders.join(names, orders["primary_product_id"] == names["product_id"], "left").drop(
        names["product_id"]
    )


def join_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with their product's names; unknown or NULL products get NULLs."""
    return items.join(_product_names(products), "product_id", "left")


def join_refunds_items(refunds: DataFrame, items: DataFrame) -> DataFrame:
    """Refunds with the product of the refunded item (one row per matching item row).

    Both sides carry ``order_id`` and ``created_at``, so only the item's product is taken.
    """
    return refunds.join(items.select("order_item_id", "product_id"), "order_item_id", "left")


def join_sessions_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Every session with each of its orders; sessions without orders appear once with NULLs.

    The user comes from the session; orders without a known session appear nowhere.
    """
    o = orders.select("website_session_id", "order_id", "gross_revenue")
    return sessions.join(o, "website_session_id", "left")


def mart_daily_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per day and primary product from staged orders and products.

    The whole order, cross-sells included, counts under its primary product; an unknown
    product leaves both names NULL.
    """
    joined = join_orders_products(orders, products)
    agg = joined.groupBy(*DAILY_ORDERS_KEYS).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("is_multi_item").cast("long").alias("multi_item_orders"),
        F.count_distinct("user_id").alias("unique_buyers"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("cogs").alias("cogs"),
        F.sum("gross_profit").alias("gross_profit"),
    )
    return agg.select(
        *DAILY_ORDERS_KEYS,
        "total_orders",
        "multi_item_orders",
        "unique_buyers",
        "gross_revenue",
        "cogs",
        "gross_profit",
        safe_ratio(F.col("gross_profit"), F.col("gross_revenue")).alias("gross_margin_pct"),
        safe_ratio(F.col("gross_revenue"), F.col("total_orders")).alias("aov"),
    )


def monthly_product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold, item revenue and item profit per sale month and product."""
    joined = join_items_products(items, products)
    return joined.groupBy(*PRODUCT_ITEMS_KEYS).agg(
        F.count("order_item_id").alias("items_sold"),
        F.sum("item_revenue").alias("item_gross_revenue"),
        F.sum("item_gross_profit").alias("item_gross_profit"),
    )


def monthly_product_refunds(refunds: DataFrame, items: DataFrame) -> DataFrame:
    """Refund count and amount per refund month and refunded product.

    The product comes from the refunded item; an unknown item gives a NULL product, and an
    item id on several item rows matches each of them.
    """
    joined = join_refunds_items(
        refunds.select("order_item_refund_id", "refund_month", "order_item_id", "refund_amount"), items
    )
    return joined.groupBy("refund_month", "product_id").agg(
        F.count("order_item_refund_id").alias("refund_count"),
        F.sum("refund_amount").alias("refund_amount"),
    )


def mart_product_items(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Monthly product sales beside that month's refunds of the product.

    Driven by sales: refunds in a month without sales of the product, and refunds of
    unknown items, appear nowhere.  Both inputs are aggregates, so the join is small.
    """
    r = refunds.select(
        F.col("refund_month"), F.col("product_id").alias("r_product_id"), "refund_count", "refund_amount"
    )
    joined = sales.join(
        r,
        (sales["product_id"] == r["r_product_id"]) & (sales["item_month"] == r["refund_month"]),
        "left",
    )
    return joined.select(
        *PRODUCT_ITEMS_KEYS,
        "items_sold",
        "item_gross_revenue",
        "item_gross_profit",
        F.coalesce(F.col("refund_count"), F.lit(0).cast("long")).alias("refund_count"),
        F.coalesce(F.col("refund_amount"), F.lit(0.0)).alias("refund_amount"),
    )


def orders_by_session(orders: DataFrame) -> DataFrame:
    """Orders reduced to one row per (session, order): revenue summed over repeated rows.

    Summing before a join on the session gives the same totals as joining every order
    row, with fewer rows crossing the shuffle.  Orders without a session never match a
    session, so they are dropped here.
    """
    return (
        orders.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id", "order_id")
        .agg(F.sum("gross_revenue").alias("gross_revenue"))
    )


def mart_traffic_summary(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly traffic and conversion by source, campaign, channel, device and visitor type.

    Driven by sessions: orders count in their session's month and orders without a known
    session appear nowhere.  A group without orders has NULL revenue and conversion 0.
    """
    keys = list(TRAFFIC_KEYS)
    s = sessions.select(*keys, "website_session_id", "user_id")
    # Session and user counts need no orders: aggregate all sessions on their own, and join
    # only the sessions that have orders, so the wide distinct-count expansion and the join
    # output stay as small as the orders.
    visits = s.groupBy(*keys).agg(
        F.count_distinct("website_session_id").alias("sessions"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    bought = (
        s.join(orders_by_session(orders), "website_session_id")
        .groupBy(*keys)
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("gross_revenue").alias("gross_revenue"))
    )
    joined = null_safe_join(visits, bought, keys)
    orders_n = F.coalesce(F.col("orders"), F.lit(0).cast("long"))
    return joined.select(
        *keys,
        "sessions",
        "unique_users",
        orders_n.alias("orders"),
        "gross_revenue",
        safe_ratio(orders_n, F.col("sessions")).alias("conversion_rate"),
    )


MART_KEYS = {
    "mart_daily_orders": DAILY_ORDERS_KEYS,
    "mart_product_items": PRODUCT_ITEMS_KEYS,
    "mart_traffic_summary": TRAFFIC_KEYS,
}
