"""Data-check queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plushlake.operators import quality
from plushlake.plans.marts import build_marts
from plushlake.sources.tables import RawTables


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row count per raw table; fails naming the first empty table."""
    return quality.check_non_empty(RawTables(spark, root).all())


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(build_marts(RawTables(spark, root)))


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_range(build_marts(RawTables(spark, root)))


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Failure count and pass flag of the five mart checks."""
    return quality.check_suite(build_marts(RawTables(spark, root)))


CHECK_NON_EMPTY_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'website_sessions', count(*) FROM website_sessions
UNION ALL SELECT 'website_pageviews', count(*) FROM website_pageviews
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_item_refunds', count(*) FROM order_item_refunds
"""
