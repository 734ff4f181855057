"""Mart queries over a folder of raw tables, and their result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plushlake.operators import marts, staging
from plushlake.plans.staging import with_staging
from plushlake.session import work_root
from plushlake.sources.tables import RawTables
from plushlake.sources.warehouse import Warehouse


def build_marts(raw: RawTables) -> dict[str, DataFrame]:
    """The three marts as lazy plans over the raw tables."""
    orders = staging.stg_orders(raw.orders)
    products = staging.stg_products(raw.products)
    items = staging.stg_order_items(raw.items)
    refunds = staging.stg_order_item_refunds(raw.refunds)
    sessions = staging.stg_sessions(raw.sessions)
    return {
        "mart_daily_orders": marts.mart_daily_orders(orders, products),
        "mart_product_items": marts.mart_product_items(
            marts.monthly_product_sales(items, products),
            marts.monthly_product_refunds(refunds, items),
        ),
        "mart_traffic_summary": marts.mart_traffic_summary(sessions, orders),
    }


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a mart as a table, rebuilt in full, under the session's shared work folder."""
    warehouse = Warehouse(spark, f"{work_root(spark, name)}/warehouse")
    warehouse.load(name, df)
    return warehouse.table(name)


def mart_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _published(
        spark, "mart_daily_orders", marts.mart_daily_orders(staging.stg_orders(raw.orders), staging.stg_products(raw.products))
    )


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return marts.monthly_product_sales(
        staging.stg_order_items(raw.items), staging.stg_products(raw.products)
    )


def monthly_product_refunds(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return marts.monthly_product_refunds(
        staging.stg_order_item_refunds(raw.refunds), staging.stg_order_items(raw.items)
    )


def mart_product_items(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "mart_product_items", build_marts(RawTables(spark, root))["mart_product_items"])


def mart_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _published(
        spark,
        "mart_traffic_summary",
        marts.mart_traffic_summary(staging.stg_sessions(raw.sessions), staging.stg_orders(raw.orders)),
    )


def join_orders_products(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    joined = marts.join_orders_products(staging.stg_orders(raw.orders), staging.stg_products(raw.products))
    return joined.select("order_id", "order_date", "primary_product_id", "product_name", "product_short_name")


def join_items_products(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    joined = marts.join_items_products(staging.stg_order_items(raw.items), staging.stg_products(raw.products))
    return joined.select("order_item_id", "item_month", "product_id", "product_name", "product_short_name")


def join_refunds_items(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    joined = marts.join_refunds_items(
        staging.stg_order_item_refunds(raw.refunds), staging.stg_order_items(raw.items)
    )
    return joined.select("order_item_refund_id", "order_item_id", "refund_month", "refund_amount", "product_id")


def join_sales_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Monthly product sales beside the same month's refunds (the product mart's last join)."""
    return build_marts(RawTables(spark, root))["mart_product_items"]


def join_sessions_orders(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    joined = marts.join_sessions_orders(staging.stg_sessions(raw.sessions), staging.stg_orders(raw.orders))
    return joined.select("website_session_id", "session_month", "channel", "user_id", "order_id", "gross_revenue")


JOIN_REFUNDS_ITEMS_SQL = with_staging(
    """
SELECT r.order_item_refund_id, r.order_item_id, r.refund_month, r.refund_amount, i.product_id
FROM stg_order_item_refunds r LEFT JOIN (SELECT order_item_id, product_id FROM order_items) i USING (order_item_id)
"""
)
JOIN_SESSIONS_ORDERS_SQL = with_staging(
    """
SELECT s.website_session_id, s.session_month, s.channel, s.user_id, o.order_id, o.gross_revenue
FROM stg_sessions s LEFT JOIN stg_orders o ON s.website_session_id = o.website_session_id
"""
)
