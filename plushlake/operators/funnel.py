"""Pageview paths: landing pages, funnel steps, exits, transitions and session depth.

Per-session facts come from aggregates (earliest or latest row by time then id), which
combine map-side, so a crawler session with a large share of all pageviews does not land in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushlake.functions.rules import CART_PAGE, PRODUCT_PAGES, safe_ratio
from plushlake.operators.ordering import earliest, latest, with_previous
from plushlake.session import work_root

# Funnel flags per session: output column and the funnel step that sets it.
STEP_FLAGS = (
    ("saw_products", "products"),
    ("saw_product_detail", "product_detail"),
    ("saw_cart", "cart"),
    ("saw_shipping", "shipping"),
    ("saw_billing", "billing"),
    ("converted", "converted"),
)

# Versions of the billing page compared by the billing test.
BILLING_VERSIONS = ("/billing", "/billing-2")


def _sessioned(pageviews: DataFrame) -> DataFrame:
    return pageviews.where(F.col("website_session_id").isNotNull())


def _dated(col: str = "created_at"):
    return F.col(col).isNotNull()


def _by_time() -> list:
    """Pageview order: time, then pageview id."""
    return [F.col("created_at"), F.col("website_pageview_id")]


def _first_page() -> list:
    """Order for picking a session's first page: time, pageview id, then a present URL
    before a missing one, so repeated log rows of one view give a stable answer."""
    return [*_by_time(), F.col("pageview_url").isNull()]


def _last_page() -> list:
    """Order for picking a session's last page (largest wins), ties as in :func:`_first_page`."""
    return [*_by_time(), F.col("pageview_url").isNotNull()]


def _per_view(pageviews: DataFrame, with_flags: bool) -> DataFrame:
    """One row per (session, pageview id): its earliest dated row and, optionally, its flags.

    Aggregating per view first and per session second gives exact distinct pageview counts
    without Spark's row expansion for distinct aggregates, so the largest table crosses the
    first shuffle once.
    """
    flags = [
        F.max(F.when(F.col("funnel_step") == step, 1).otherwise(0)).cast("long").alias(name)
        for name, step in STEP_FLAGS
    ] if with_flags else []
    return _sessioned(pageviews).groupBy("website_session_id", "website_pageview_id").agg(
        earliest(_first_page(), [F.col("pageview_url")], _dated()).alias("landing"), *flags
    )


def session_funnel_flags(pageviews: DataFrame) -> DataFrame:
    """Per session: landing page, distinct pageviews and a 0/1 flag per funnel step reached."""
    agg = _per_view(pageviews, True).groupBy("website_session_id").agg(
        F.min("landing").alias("landing"),
        F.count("website_pageview_id").alias("pageviews"),
        *[F.max(name).alias(name) for name, _ in STEP_FLAGS],
    )
    return agg.select(
        "website_session_id",
        F.col("landing.pageview_url").alias("landing_page"),
        "pageviews",
        *[name for name, _ in STEP_FLAGS],
    )


def funnel_by_landing_page(flags: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions reaching each step, per session month and landing page."""
    months = (
        sessions.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(F.min("session_month").alias("session_month"))
    )
    joined = flags.join(months, "website_session_id", "left")
    targets = (
        ("to_products", "saw_products"),
        ("to_product_detail", "saw_product_detail"),
        ("to_cart", "saw_cart"),
        ("to_shipping", "saw_shipping"),
        ("to_billing", "saw_billing"),
        ("to_thank_you", "converted"),
    )
    return joined.groupBy("session_month", "landing_page").agg(
        F.count("website_session_id").alias("sessions"),
        *[F.sum(flag).cast("long").alias(name) for name, flag in targets],
    )


def landing_pages(pageviews: DataFrame) -> DataFrame:
    """Per session: the URL of its earliest dated pageview (NULL when none is dated)."""
    agg = _sessioned(pageviews).groupBy("website_session_id").agg(
        earliest(_first_page(), [F.col("pageview_url")], _dated()).alias("landing")
    )
    return agg.select("website_session_id", F.col("landing.pageview_url").alias("landing_page"))


def session_landings(pageviews: DataFrame) -> DataFrame:
    """Per session with a dated pageview: landing page, landing time and distinct pageviews."""
    agg = _per_view(pageviews, False).groupBy("website_session_id").agg(
        F.min("landing").alias("landing"),
        F.count("website_pageview_id").alias("pageviews"),
    )
    return agg.where(F.col("landing").isNotNull()).select(
        "website_session_id",
        F.col("landing.pageview_url").alias("landing_page"),
        F.col("landing.k0").alias("landed_at"),
        "pageviews",
    )


def _orders_per_session(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def landing_page_test(pageviews: DataFrame, orders: DataFrame, start: str, end: str) -> DataFrame:
    """Landing-page A/B test: sessions landing in ``[start, end)`` per landing page.

    Bounce is exactly one distinct pageview; orders are distinct order ids of the session.
    Order ids of one session are counted once even across several landing pages, since a
    session has exactly one landing page.
    """
    landed = session_landings(pageviews).where(
        (F.col("landed_at") >= F.to_timestamp(F.lit(start))) & (F.col("landed_at") < F.to_timestamp(F.lit(end)))
    )
    order_ids = (
        orders.where(F.col("website_session_id").isNotNull() & F.col("order_id").isNotNull())
        .select("website_session_id", "order_id")
        .distinct()
    )
    per_session = landed.join(order_ids, "website_session_id", "left")
    agg = per_session.groupBy("landing_page").agg(
        F.count_distinct("website_session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("pageviews") == 1, F.col("website_session_id"))).alias(
            "bounced_sessions"
        ),
        F.count_distinct("order_id").alias("orders"),
    )
    return agg.select(
        "landing_page",
        "sessions",
        "bounced_sessions",
        safe_ratio(F.col("bounced_sessions"), F.col("sessions")).alias("bounce_rate"),
        "orders",
        safe_ratio(F.col("orders"), F.col("sessions")).alias("conversion_rate"),
    )


def bounce_rate_by_landing_month(pageviews: DataFrame) -> DataFrame:
    """Bounce rate per landing month and landing page."""
    landed = session_landings(pageviews)
    agg = landed.groupBy(
        F.trunc(F.to_date("landed_at"), "month").alias("landing_month"), "landing_page"
    ).agg(
        F.count("website_session_id").alias("sessions"),
        F.count_if(F.col("pageviews") == 1).alias("bounced_sessions"),
    )
    return agg.withColumn("bounce_rate", safe_ratio(F.col("bounced_sessions"), F.col("sessions")))


def billing_page_test(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions that saw each billing page version, and how many of them ordered."""
    billing = _sessioned(pageviews).where(F.col("pageview_url").isin(*BILLING_VERSIONS))
    undated = F.col("created_at").isNull()
    version = billing.groupBy("website_session_id").agg(
        earliest([undated, F.col("created_at"), F.col("website_pageview_id")], [F.col("pageview_url")]).alias("v")
    ).select("website_session_id", F.col("v.pageview_url").alias("billing_version"))
    order_ids = (
        orders.where(F.col("website_session_id").isNotNull())
        .select("website_session_id", "order_id")
        .distinct()
    )
    agg = version.join(order_ids, "website_session_id", "left").groupBy("billing_version").agg(
        F.count_distinct("website_session_id").alias("sessions"),
        F.count_distinct("order_id").alias("orders"),
    )
    return agg.withColumn("conversion_rate", safe_ratio(F.col("orders"), F.col("sessions")))


def product_page_clickthrough(pageviews: DataFrame) -> DataFrame:
    """Per product page: sessions with a dated view, and those that reached the cart after it."""
    s = _sessioned(pageviews).where(_dated())
    first_view = (
        s.where(F.col("pageview_url").isin(*PRODUCT_PAGES))
        .groupBy("website_session_id", F.col("pageview_url").alias("product_page"))
        .agg(earliest(_by_time(), []).alias("seen"))
    )
    last_cart = (
        s.where(F.col("pageview_url") == CART_PAGE)
        .groupBy("website_session_id")
        .agg(latest(_by_time(), []).alias("cart"))
    )
    joined = first_view.join(last_cart, "website_session_id", "left")
    agg = joined.groupBy("product_page").agg(
        F.count("website_session_id").alias("sessions"),
        F.count_if(F.coalesce(F.col("cart") > F.col("seen"), F.lit(False))).alias("to_cart"),
    )
    return agg.withColumn("clickthrough_rate", safe_ratio(F.col("to_cart"), F.col("sessions")))


def pageviews_per_session(pageviews: DataFrame) -> DataFrame:
    """Distribution of distinct pageviews per session, with each depth's share of sessions."""
    depth = _sessioned(pageviews).groupBy("website_session_id").agg(
        F.count_distinct("website_pageview_id").alias("pageviews")
    )
    dist = depth.groupBy("pageviews").agg(F.count("website_session_id").alias("sessions"))
    # One row per distinct depth: small enough for a single partition.
    return dist.withColumn(
        "share", safe_ratio(F.col("sessions"), F.sum("sessions").over(Window.partitionBy()))
    )


def session_duration(pageviews: DataFrame) -> DataFrame:
    """Per session: first and last dated pageview, whole seconds between, distinct pageviews."""
    per_view = (
        _sessioned(pageviews)
        .where(_dated())
        .groupBy("website_session_id", "website_pageview_id")
        .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    )
    # Per view, then per session: exact distinct pageviews without row expansion.
    agg = per_view.groupBy("website_session_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("website_pageview_id").alias("pageviews"),
    )
    return agg.select(
        "website_session_id",
        "first_seen",
        "last_seen",
        (F.unix_timestamp("last_seen") - F.unix_timestamp("first_seen")).cast("long").alias("duration_seconds"),
        "pageviews",
    )


def exit_pages(pageviews: DataFrame) -> DataFrame:
    """Sessions by the URL of their latest dated pageview, with share of all sessions."""
    exits = _sessioned(pageviews).groupBy("website_session_id").agg(
        latest(_last_page(), [F.col("pageview_url")], _dated()).alias("exit")
    )
    dist = (
        exits.where(F.col("exit").isNotNull())
        .groupBy(F.col("exit.pageview_url").alias("exit_page"))
        .agg(F.count("website_session_id").alias("sessions"))
    )
    total = dist.agg(F.sum("sessions")).scalar()
    return dist.withColumn("share", safe_ratio(F.col("sessions"), total))


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Counts of direct moves from one page to the next within a session."""
    dated = _sessioned(pageviews).where(_dated() & F.col("website_pageview_id").isNotNull())
    views = (
        dated
        .groupBy("website_session_id", "website_pageview_id")
        .agg(earliest([F.col("created_at"), F.col("pageview_url").isNull()], [F.col("pageview_url")]).alias("v"))
        .select(
            "website_session_id",
            "website_pageview_id",
            F.col("v.k0").alias("created_at"),
            F.col("v.pageview_url").alias("pageview_url"),
        )
    )
    linked = with_previous(views, ["website_session_id"], "created_at", "website_pageview_id", ["pageview_url"])
    pairs = linked.where(F.col("prev_website_pageview_id").isNotNull())
    return pairs.groupBy(
        F.col("prev_pageview_url").alias("from_url"), F.col("pageview_url").alias("to_url")
    ).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("website_session_id").alias("sessions"),
    )


def crawler_sessions(pageviews: DataFrame, threshold: int = 200) -> DataFrame:
    """Sessions with more than ``threshold`` distinct pageviews, with their span and URLs."""
    rows = _sessioned(pageviews)
    # Distinct counts are two-level aggregates (per view or per URL, then per session), so no
    # row expansion.  Crawlers are few and found first; only their URLs are shuffled.
    views = (
        rows.groupBy("website_session_id", "website_pageview_id")
        .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
        .groupBy("website_session_id")
        .agg(
            F.count("website_pageview_id").alias("pageviews"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(F.col("pageviews") > threshold)
    )
    # Written once, so that the join below is planned by its size.
    path = f"{work_root(pageviews.sparkSession, 'crawler_sessions')}/sessions.parquet"
    views.write.parquet(path)
    views = pageviews.sparkSession.read.schema(views.schema).parquet(path)
    urls = (
        rows.select("website_session_id", "pageview_url")
        .join(views.select("website_session_id"), "website_session_id", "left_semi")
        .distinct()
        .groupBy("website_session_id")
        .agg(F.count("pageview_url").alias("distinct_urls"))
    )
    return views.join(urls, "website_session_id", "left").select(
        "website_session_id",
        "pageviews",
        "first_seen",
        "last_seen",
        F.coalesce(F.col("distinct_urls"), F.lit(0).cast("long")).alias("distinct_urls"),
    )
