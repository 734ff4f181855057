"""Streaming jobs: daily orders, traffic summary, funnel counts and session activity.

Each job folds its streams into checkpointed streaming state, or every micro-batch into values that
readers put together, and writes them to a changelog under ``work_dir``.  ``start_*`` runs the streams: to the
end of the available input (the default, for scheduled runs) or, given ``interval``, on a
processing-time trigger until stopped.  ``read_*`` computes the current result from the
changelogs at any time.  Restarting with the same ``work_dir`` resumes from the checkpoint
and processes only new input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plushlake.functions.rules import safe_ratio
from plushlake.operators import staging
from plushlake.operators.joins import null_safe_join
from plushlake.operators.marts import DAILY_ORDERS_KEYS, TRAFFIC_KEYS
from plushlake.plans.staging import with_staging
from plushlake.schemas import RAW_SCHEMAS
from plushlake.session import configure_session, work_root
from plushlake.sources.tables import RawTables
from plushlake.streaming.changelog import (
    configure_streaming,
    count_values,
    current,
    distinct_values,
    folded,
    run_changelog,
    table_stream,
)


def _prepare(spark: SparkSession) -> None:
    configure_session(spark)
    configure_streaming(spark)


def _empty(spark: SparkSession, table: str) -> DataFrame:
    """A static, empty raw table: the same aggregates over it describe the changelog schemas."""
    return spark.createDataFrame([], RAW_SCHEMAS[table])


# How the rows of a batch, and then those of all batches, are put together; other parts keep streaming state.
FOLDS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "counts": DataFrame.distinct,
    "session_rows": lambda rows: rows.groupBy(*_SESSION_KEYS).agg(F.sum("session_rows").alias("session_rows")),
    "order_revenue": lambda rows: rows.groupBy(*_ORDER_KEYS).agg(F.sum("gross_revenue").alias("gross_revenue")),
    "last_seen": lambda rows: rows.groupBy("website_session_id").agg(F.max("last").alias("last")),
}


def _start(
    parts: dict[str, DataFrame], work_dir: str, prefix: str, interval: str | None
) -> list[StreamingQuery]:
    # Active streaming queries need unique names; runs over different folders may overlap.
    run = hashlib.sha1(work_dir.encode()).hexdigest()[:10]
    return [
        run_changelog(
            df, f"{work_dir}/{name}", f"{work_dir}/checkpoints/{name}", f"{prefix}_{name}_{run}", interval, fold=FOLDS.get(name)
        )
        for name, df in parts.items()
    ]


# Daily orders per primary product.


def _daily_orders_parts(orders: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    names = products.select("product_id", "product_name", "product_short_name")
    staged = staging.stg_orders(orders)
    rows = staged.join(names, staged["primary_product_id"] == names["product_id"], "left")
    keys = list(DAILY_ORDERS_KEYS)
    return {
        "sums": rows.groupBy(*keys).agg(
            F.sum("is_multi_item").cast("long").alias("multi_item_orders"),
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("cogs").alias("cogs"),
            F.sum("gross_profit").alias("gross_profit"),
        ),
        "counts": distinct_values(rows, keys, {"total_orders": F.col("order_id"), "unique_buyers": F.col("user_id")}),
    }


def start_daily_orders(
    spark: SparkSession, orders: DataFrame, products: DataFrame, work_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Fold an order stream into daily sums and the distinct orders and buyers of each day group."""
    _prepare(spark)
    return _start(_daily_orders_parts(orders, products), work_dir, "daily_orders", interval)


def read_daily_orders(spark: SparkSession, products: DataFrame, work_dir: str) -> DataFrame:
    """Current daily sales per primary product from the changelogs under ``work_dir``."""
    _prepare(spark)
    like = _daily_orders_parts(_empty(spark, "shop_orders"), products)
    keys = list(DAILY_ORDERS_KEYS)
    joined = null_safe_join(
        current(spark, f"{work_dir}/sums", keys, like["sums"]),
        count_values(spark, f"{work_dir}/counts", keys, ["total_orders", "unique_buyers"], like["counts"]),
        keys,
    )
    total = F.coalesce(F.col("total_orders"), F.lit(0).cast("long"))
    return joined.select(
        *keys,
        total.alias("total_orders"),
        "multi_item_orders",
        F.coalesce(F.col("unique_buyers"), F.lit(0).cast("long")).alias("unique_buyers"),
        "gross_revenue",
        "cogs",
        "gross_profit",
        safe_ratio(F.col("gross_profit"), F.col("gross_revenue")).alias("gross_margin_pct"),
        safe_ratio(F.col("gross_revenue"), total).alias("aov"),
    )


def daily_orders_stream(spark: SparkSession, orders: DataFrame, products: DataFrame, work_dir: str) -> DataFrame:
    """Daily sales per primary product after consuming all available orders.

    Repeated rows add to sums and never to distinct counts, and late rows update their own
    day, exactly as in the batch mart.
    """
    start_daily_orders(spark, orders, products, work_dir)
    return read_daily_orders(spark, products, work_dir)


# Monthly traffic and conversion.

_SESSION_KEYS = ["website_session_id", *TRAFFIC_KEYS, "user_id"]
_ORDER_KEYS = ["website_session_id", "order_id"]


def _traffic_parts(sessions: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    return {
        "session_rows": staging.stg_sessions(sessions).select(*_SESSION_KEYS, F.lit(1).cast("long").alias("session_rows")),
        "order_revenue": staging.stg_orders(orders)
        .where(F.col("website_session_id").isNotNull())
        .select(*_ORDER_KEYS, "gross_revenue"),
    }


def start_traffic_summary(
    spark: SparkSession, sessions: DataFrame, orders: DataFrame, work_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Count session rows per (session, attributes, user) and add up revenue per (session,
    order), batch by batch."""
    _prepare(spark)
    return _start(_traffic_parts(sessions, orders), work_dir, "traffic", interval)


def read_traffic_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current monthly traffic and conversion: the values of all batches joined on the session.

    An order that arrived before its session counts once the session has arrived.
    """
    _prepare(spark)
    like = _traffic_parts(_empty(spark, "website_sessions"), _empty(spark, "shop_orders"))
    s, o = (folded(spark, f"{work_dir}/{name}", FOLDS[name], like[name]) for name in ("session_rows", "order_revenue"))
    keys = list(TRAFFIC_KEYS)
    agg = s.join(o, "website_session_id", "left").groupBy(*keys).agg(
        F.count_distinct("website_session_id").alias("sessions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("session_rows") * F.col("gross_revenue")).alias("gross_revenue"),
    )
    return agg.select(
        *keys, "sessions", "unique_users", "orders", "gross_revenue",
        safe_ratio(F.col("orders"), F.col("sessions")).alias("conversion_rate"),
    )


def traffic_summary_stream(spark: SparkSession, sessions: DataFrame, orders: DataFrame, work_dir: str) -> DataFrame:
    """Monthly traffic and conversion after consuming all available sessions and orders."""
    start_traffic_summary(spark, sessions, orders, work_dir)
    return read_traffic_summary(spark, work_dir)


# Live funnel.

_FUNNEL_KEYS = ["pageview_date", "funnel_step"]


def _funnel_parts(pageviews: DataFrame) -> dict[str, DataFrame]:
    rows = staging.stg_pageviews(pageviews).where(F.col("pageview_date").isNotNull())
    return {
        "counts": distinct_values(
            rows, _FUNNEL_KEYS, {"pageviews": F.col("website_pageview_id"), "sessions": F.col("website_session_id")}
        )
    }


def start_funnel_counts(
    spark: SparkSession, pageviews: DataFrame, work_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    _prepare(spark)
    return _start(_funnel_parts(pageviews), work_dir, "funnel", interval)


def read_funnel_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current distinct pageviews and sessions per day and funnel step."""
    _prepare(spark)
    like = _funnel_parts(_empty(spark, "website_pageviews"))
    return count_values(spark, f"{work_dir}/counts", _FUNNEL_KEYS, ["pageviews", "sessions"], like["counts"])


def funnel_counts_stream(spark: SparkSession, pageviews: DataFrame, work_dir: str) -> DataFrame:
    """Pageviews and sessions per day and funnel step after consuming all available pageviews."""
    start_funnel_counts(spark, pageviews, work_dir)
    return read_funnel_counts(spark, work_dir)


# Per-session activity.


def _activity_parts(pageviews: DataFrame) -> dict[str, DataFrame]:
    rows = staging.stg_pageviews(pageviews).where(F.col("website_session_id").isNotNull())
    last = F.struct(
        F.col("created_at").alias("t"),
        F.col("website_pageview_id").alias("id"),
        F.col("pageview_url").isNotNull().alias("has_url"),
        F.col("pageview_url").alias("url"),
    )
    return {
        "last_seen": rows.select("website_session_id", F.when(F.col("created_at").isNotNull(), last).alias("last")),
        "counts": distinct_values(rows, ["website_session_id"], {"pageviews": F.col("website_pageview_id")}),
    }


def start_session_activity(
    spark: SparkSession, pageviews: DataFrame, work_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    _prepare(spark)
    return _start(_activity_parts(pageviews), work_dir, "session_activity", interval)


def read_session_activity(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current distinct pageviews, last activity and last URL per session."""
    _prepare(spark)
    like = _activity_parts(_empty(spark, "website_pageviews"))
    keys = ["website_session_id"]
    joined = count_values(spark, f"{work_dir}/counts", keys, ["pageviews"], like["counts"]).join(
        folded(spark, f"{work_dir}/last_seen", FOLDS["last_seen"], like["last_seen"]), keys, "left"
    )
    return joined.select(
        "website_session_id", "pageviews", F.col("last.t").alias("last_seen"), F.col("last.url").alias("last_url")
    )


def session_activity_stream(spark: SparkSession, pageviews: DataFrame, work_dir: str) -> DataFrame:
    """Per session: distinct pageviews, last activity and the URL seen last."""
    start_session_activity(spark, pageviews, work_dir)
    return read_session_activity(spark, work_dir)


# Jobs over a folder of raw tables: each table file is streamed, and state is kept under a
# fresh folder of the session's shared checkpoint location.


def streaming_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    return daily_orders_stream(
        spark,
        table_stream(spark, root, "shop_orders"),
        staging.stg_products(RawTables(spark, root).products),
        work_root(spark, "streaming_daily_orders"),
    )


def streaming_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    return traffic_summary_stream(
        spark,
        table_stream(spark, root, "website_sessions"),
        table_stream(spark, root, "shop_orders"),
        work_root(spark, "streaming_traffic_summary"),
    )


def streaming_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel_counts_stream(
        spark, table_stream(spark, root, "website_pageviews"), work_root(spark, "streaming_funnel_counts")
    )


def streaming_session_activity(spark: SparkSession, root: str) -> DataFrame:
    return session_activity_stream(
        spark, table_stream(spark, root, "website_pageviews"), work_root(spark, "streaming_session_activity")
    )


# Result SQL of the final results (DuckDB, raw tables as views).
STREAMING_FUNNEL_COUNTS_SQL = with_staging(
    """
SELECT pageview_date, funnel_step, COUNT(DISTINCT website_pageview_id) AS pageviews,
  COUNT(DISTINCT website_session_id) AS sessions
FROM stg_pageviews WHERE pageview_date IS NOT NULL GROUP BY ALL
"""
)

STREAMING_SESSION_ACTIVITY_SQL = with_staging(
    """
SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pageviews, MAX(created_at) AS last_seen,
  arg_max_null(pageview_url, (created_at, website_pageview_id, pageview_url IS NOT NULL, pageview_url))
    FILTER (WHERE created_at IS NOT NULL) AS last_url
FROM stg_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1
"""
)
