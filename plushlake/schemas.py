"""Declared schemas of the six raw shop tables.

The operational database has no keys or NOT NULL constraints, so every column is nullable.
``created_at`` arrives as text; staging parses it.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = (
    "products",
    "website_sessions",
    "website_pageviews",
    "shop_orders",
    "order_items",
    "order_item_refunds",
)

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "products": _struct(("product_id", _L), ("created_at", _S), ("product_name", _S)),
    "website_sessions": _struct(
        ("website_session_id", _L),
        ("created_at", _S),
        ("user_id", _L),
        ("is_repeat_session", _L),
        ("utm_source", _S),
        ("utm_campaign", _S),
        ("utm_content", _S),
        ("device_type", _S),
        ("http_referer", _S),
    ),
    "website_pageviews": _struct(
        ("website_pageview_id", _L),
        ("created_at", _S),
        ("website_session_id", _L),
        ("pageview_url", _S),
    ),
    "shop_orders": _struct(
        ("order_id", _L),
        ("created_at", _S),
        ("website_session_id", _L),
        ("user_id", _L),
        ("primary_product_id", _L),
        ("items_purchased", _L),
        ("price_usd", _D),
        ("cogs_usd", _D),
    ),
    "order_items": _struct(
        ("order_item_id", _L),
        ("created_at", _S),
        ("order_id", _L),
        ("product_id", _L),
        ("is_primary_item", _L),
        ("price_usd", _D),
        ("cogs_usd", _D),
    ),
    "order_item_refunds": _struct(
        ("order_item_refund_id", _L),
        ("created_at", _S),
        ("order_item_id", _L),
        ("order_id", _L),
        ("refund_amount_usd", _D),
    ),
}


def id_column(table: str) -> str:
    """The id of a raw table is its first column."""
    return RAW_SCHEMAS[table].fields[0].name
