"""Staging: type each raw table row for row, with calendar columns and business rules.

No staging function filters or deduplicates.  Each is a single ``select`` so that rules
that read raw values (the channel) see them before defaults replace NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plushlake.functions import rules
from plushlake.functions.timestamps import month_start, parse_created_at, strict_parse_created_at


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def _long(df: DataFrame, name: str) -> Column:
    """Safe cast to a whole number; a floating value is rounded, other text becomes NULL."""
    col = F.col(name)
    return (F.round(col) if isinstance(_dtype(df, name), (T.DoubleType, T.FloatType)) else col).try_cast("long")


def _double(df: DataFrame, name: str) -> Column:
    return F.col(name).try_cast("double")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with parsed time, calendar columns, profit, margin and a multi-item flag.

    Unparseable times become NULL, and so do the calendar columns derived from them.
    """
    ts = parse_created_at(F.col("created_at"), _dtype(orders, "created_at"))
    revenue = _double(orders, "price_usd")
    cogs = _double(orders, "cogs_usd")
    profit = revenue - cogs
    return orders.select(
        _long(orders, "order_id").alias("order_id"),
        ts.alias("created_at"),
        F.to_date(ts).alias("order_date"),
        month_start(F.to_date(ts)).alias("order_month"),
        F.year(ts).cast("long").alias("order_year"),
        F.dayofweek(ts).cast("long").alias("day_of_week"),
        _long(orders, "website_session_id").alias("website_session_id"),
        _long(orders, "user_id").alias("user_id"),
        _long(orders, "primary_product_id").alias("primary_product_id"),
        _long(orders, "items_purchased").alias("items_purchased"),
        revenue.alias("gross_revenue"),
        cogs.alias("cogs"),
        profit.alias("gross_profit"),
        rules.safe_ratio(profit, revenue).alias("gross_margin"),
        rules.flag(F.col("items_purchased") > 1).alias("is_multi_item"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Items with sale date and month, a cross-sell flag and item profit.

    ``created_at`` is parsed safely, but the sale date and month fail the job on a present
    value that is not a time, as do prices and costs that are not numbers.
    """
    dtype = _dtype(items, "created_at")
    ts = parse_created_at(F.col("created_at"), dtype)
    strict = strict_parse_created_at(F.col("created_at"), "order_items", dtype)
    revenue = F.col("price_usd").cast("double")
    cogs = F.col("cogs_usd").cast("double")
    return items.select(
        _long(items, "order_item_id").alias("order_item_id"),
        ts.alias("created_at"),
        F.to_date(strict).alias("item_date"),
        month_start(F.to_date(strict)).alias("item_month"),
        _long(items, "order_id").alias("order_id"),
        _long(items, "product_id").alias("product_id"),
        _long(items, "is_primary_item").alias("is_primary_item"),
        rules.flag(F.col("is_primary_item") == 0).alias("is_cross_sell_item"),
        revenue.alias("item_revenue"),
        cogs.alias("item_cogs"),
        (revenue - cogs).alias("item_gross_profit"),
    )


def stg_order_item_refunds(refunds: DataFrame) -> DataFrame:
    """Refunds with refund date and month; a present time or amount that does not parse fails the job."""
    ts = strict_parse_created_at(F.col("created_at"), "order_item_refunds", _dtype(refunds, "created_at"))
    return refunds.select(
        _long(refunds, "order_item_refund_id").alias("order_item_refund_id"),
        ts.alias("created_at"),
        F.to_date(ts).alias("refund_date"),
        month_start(F.to_date(ts)).alias("refund_month"),
        _long(refunds, "order_item_id").alias("order_item_id"),
        _long(refunds, "order_id").alias("order_id"),
        F.col("refund_amount_usd").cast("double").alias("refund_amount"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Products with launch time and the fixed short label per id; names pass unchanged."""
    pid = _long(products, "product_id")
    return products.select(
        pid.alias("product_id"),
        parse_created_at(F.col("created_at"), _dtype(products, "created_at")).alias("launch_date"),
        F.col("product_name").cast("string").alias("product_name"),
        rules.product_short_name(pid).alias("product_short_name"),
    )


def stg_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with calendar columns, visitor type, attribution defaults and channel.

    One ``select``: the channel reads the raw attribution columns, before the defaults.
    """
    ts = parse_created_at(F.col("created_at"), _dtype(sessions, "created_at"))
    date = F.to_date(ts)
    d = rules.ATTRIBUTION_DEFAULTS
    return sessions.select(
        _long(sessions, "website_session_id").alias("website_session_id"),
        ts.alias("created_at"),
        date.alias("session_date"),
        month_start(date).alias("session_month"),
        F.year(ts).cast("long").alias("session_year"),
        _long(sessions, "user_id").alias("user_id"),
        F.col("is_repeat_session").cast("long").alias("is_repeat_session"),
        rules.visitor_type(F.col("is_repeat_session")).alias("visitor_type"),
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in d.items()],
        rules.channel(F.col("utm_source"), F.col("utm_campaign"), F.col("http_referer")).alias(
            "channel"
        ),
    )


def stg_pageviews(pageviews: DataFrame) -> DataFrame:
    """Pageviews with date, month and funnel step; a present time that does not parse fails."""
    ts = strict_parse_created_at(F.col("created_at"), "website_pageviews", _dtype(pageviews, "created_at"))
    date = F.to_date(ts)
    return pageviews.select(
        _long(pageviews, "website_pageview_id").alias("website_pageview_id"),
        ts.alias("created_at"),
        date.alias("pageview_date"),
        month_start(date).alias("pageview_month"),
        _long(pageviews, "website_session_id").alias("website_session_id"),
        F.col("pageview_url").cast("string").alias("pageview_url"),
        rules.funnel_step(F.col("pageview_url")).alias("funnel_step"),
    )


STAGING_MODELS = {
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_order_item_refunds": ("order_item_refunds", stg_order_item_refunds),
    "stg_products": ("products", stg_products),
    "stg_sessions": ("website_sessions", stg_sessions),
    "stg_pageviews": ("website_pageviews", stg_pageviews),
}
