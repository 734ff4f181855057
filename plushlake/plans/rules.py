"""The shop's business rules applied to whole raw tables, one rule per query.

Each query returns the row id, the rule's inputs and its output for every row of the table
it reads, so a rule can be inspected and tested on the real data on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plushlake.functions import rules
from plushlake.operators import staging
from plushlake.plans.staging import with_staging
from plushlake.sources.tables import RawTables


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Marketing channel from the raw source, campaign and referer of each session."""
    s = RawTables(spark, root).sessions
    return s.select(
        "website_session_id",
        "utm_source",
        "utm_campaign",
        "http_referer",
        rules.channel(F.col("utm_source"), F.col("utm_campaign"), F.col("http_referer")).alias("channel"),
    )


def funnel_step(spark: SparkSession, root: str) -> DataFrame:
    """Funnel step of each pageview's URL."""
    p = RawTables(spark, root).pageviews
    return p.select("website_pageview_id", "pageview_url", rules.funnel_step(F.col("pageview_url")).alias("funnel_step"))


def attribution_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Session attribution columns with missing values replaced by their defaults."""
    return staging.stg_sessions(RawTables(spark, root).sessions).select(
        "website_session_id", *rules.ATTRIBUTION_DEFAULTS
    )


def visitor_type(spark: SparkSession, root: str) -> DataFrame:
    """New or returning visitor for each session."""
    return staging.stg_sessions(RawTables(spark, root).sessions).select(
        "website_session_id", "is_repeat_session", "visitor_type"
    )


def product_short_name(spark: SparkSession, root: str) -> DataFrame:
    """Fixed short product label of each sold item's product id."""
    i = RawTables(spark, root).items
    return i.select(
        "order_item_id", "product_id", rules.product_short_name(F.col("product_id")).alias("product_short_name")
    )


def multi_item_flag(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orders(RawTables(spark, root).orders).select("order_id", "items_purchased", "is_multi_item")


def cross_sell_flag(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_order_items(RawTables(spark, root).items).select(
        "order_item_id", "is_primary_item", "is_cross_sell_item"
    )


def order_profit_margin(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orders(RawTables(spark, root).orders).select(
        "order_id", "gross_revenue", "cogs", "gross_profit", "gross_margin"
    )


def item_profit(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_order_items(RawTables(spark, root).items).select(
        "order_item_id", "item_revenue", "item_cogs", "item_gross_profit"
    )


CHANNEL_ATTRIBUTION_SQL = """
SELECT website_session_id, utm_source, utm_campaign, http_referer,
  channel
FROM website_sessions
"""
FUNNEL_STEP_SQL = with_staging("SELECT website_pageview_id, pageview_url, funnel_step FROM stg_pageviews")
ATTRIBUTION_DEFAULTS_SQL = with_staging(
    "SELECT website_session_id, utm_source, utm_campaign, utm_content, device_type, http_referer FROM stg_sessions"
)
VISITOR_TYPE_SQL = with_staging("SELECT website_session_id, is_repeat_session, visitor_type FROM stg_sessions")
MULTI_ITEM_FLAG_SQL = with_staging("SELECT order_id, items_purchased, is_multi_item FROM stg_orders")
CROSS_SELL_FLAG_SQL = with_staging("SELECT order_item_id, is_primary_item, is_cross_sell_item FROM stg_order_items")
ORDER_PROFIT_MARGIN_SQL = with_staging(
    "SELECT order_id, gross_revenue, cogs, gross_profit, gross_margin FROM stg_orders"
)
ITEM_PROFIT_SQL = with_staging("SELECT order_item_id, item_revenue, item_cogs, item_gross_profit FROM stg_order_items")
