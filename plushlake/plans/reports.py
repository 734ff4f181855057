"""Analytic report queries over a folder of raw tables.

Each function stages the raw tables it needs and applies one operator; Catalyst prunes the
columns and calendar parsing a report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plushlake.operators import audit, customers, funnel, open_sessions, overview, products, staging, traffic
from plushlake.functions.timestamps import duckdb_parse
from plushlake.plans.staging import with_staging
from plushlake.schemas import RAW_SCHEMAS, RAW_TABLES, id_column
from plushlake.sources.tables import RawTables


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(spark, root)


def _sessions(raw: RawTables) -> DataFrame:
    return staging.stg_sessions(raw.sessions)


def _orders(raw: RawTables) -> DataFrame:
    return staging.stg_orders(raw.orders)


def _items(raw: RawTables) -> DataFrame:
    return staging.stg_order_items(raw.items)


def _pageviews(raw: RawTables) -> DataFrame:
    return staging.stg_pageviews(raw.pageviews)


# Traffic and conversion.


def channel_performance_monthly(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return traffic.channel_performance_monthly(_sessions(raw), _orders(raw))


def campaign_device_conversion(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return traffic.campaign_device_conversion(_sessions(raw), _orders(raw))


def utm_content_performance(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return traffic.utm_content_performance(_sessions(raw), _orders(raw))


def referer_host_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return traffic.referer_host_breakdown(_raw(spark, root).sessions)


def brand_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return traffic.brand_share_monthly(_sessions(_raw(spark, root)))


def traffic_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return traffic.traffic_by_weekday_hour(_sessions(raw), _orders(raw))


def weekly_traffic_trend(spark: SparkSession, root: str) -> DataFrame:
    return traffic.weekly_traffic_trend(_sessions(_raw(spark, root)))


def new_vs_repeat_conversion(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return traffic.new_vs_repeat_conversion(_sessions(raw), _orders(raw))


# Buyers and visitors.


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_value(_orders(_raw(spark, root)))


def repeat_purchase_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_by_cohort(_orders(_raw(spark, root)))


def visitor_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.visitor_retention_cohorts(_sessions(_raw(spark, root)))


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers.days_between_orders(_orders(_raw(spark, root)))


def second_order_curve(spark: SparkSession, root: str) -> DataFrame:
    return customers.second_order_curve(_orders(_raw(spark, root)))


def repeat_session_gap(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_session_gap(_sessions(_raw(spark, root)))


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return customers.first_touch_attribution(_sessions(raw), _orders(raw))


def sessions_before_first_order(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return customers.sessions_before_first_order(_sessions(raw), _orders(raw))


def time_to_order(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return customers.time_to_order(_orders(raw), _sessions(raw))


# Pageview paths.


def session_funnel_flags(spark: SparkSession, root: str) -> DataFrame:
    return funnel.session_funnel_flags(_pageviews(_raw(spark, root)))


def funnel_by_landing_page(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return funnel.funnel_by_landing_page(funnel.session_funnel_flags(_pageviews(raw)), _sessions(raw))


# Test window of the landing-page comparison: the first weeks in which both the home page
# and the first lander took paid search traffic.
LANDING_TEST_START = "2012-06-19 00:00:00"
LANDING_TEST_END = "2012-07-28 00:00:00"


def landing_page_test(
    spark: SparkSession, root: str, start: str = LANDING_TEST_START, end: str = LANDING_TEST_END
) -> DataFrame:
    raw = _raw(spark, root)
    return funnel.landing_page_test(_pageviews(raw), _orders(raw), start, end)


def bounce_rate_by_landing_month(spark: SparkSession, root: str) -> DataFrame:
    return funnel.bounce_rate_by_landing_month(_pageviews(_raw(spark, root)))


def billing_page_test(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return funnel.billing_page_test(_pageviews(raw), _orders(raw))


def product_page_clickthrough(spark: SparkSession, root: str) -> DataFrame:
    return funnel.product_page_clickthrough(_pageviews(_raw(spark, root)))


def pageviews_per_session(spark: SparkSession, root: str) -> DataFrame:
    return funnel.pageviews_per_session(_pageviews(_raw(spark, root)))


def session_duration(spark: SparkSession, root: str) -> DataFrame:
    return funnel.session_duration(_pageviews(_raw(spark, root)))


def peak_open_sessions(spark: SparkSession, root: str) -> DataFrame:
    return open_sessions.peak_open_sessions(_pageviews(_raw(spark, root)))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return funnel.page_transitions(_pageviews(_raw(spark, root)))


def exit_pages(spark: SparkSession, root: str) -> DataFrame:
    return funnel.exit_pages(_pageviews(_raw(spark, root)))


def crawler_sessions(spark: SparkSession, root: str, threshold: int = 200) -> DataFrame:
    return funnel.crawler_sessions(_pageviews(_raw(spark, root)), threshold)


# Products and overview.


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return overview.monthly_revenue_growth(_orders(_raw(spark, root)))


def daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    return overview.daily_revenue_running_total(_orders(_raw(spark, root)))


def orders_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return overview.orders_by_weekday(_orders(_raw(spark, root)))


def yearly_business_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return overview.yearly_business_summary(
        _sessions(raw), _orders(raw), staging.stg_order_item_refunds(raw.refunds)
    )


def refund_rate_by_sale_month(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return products.refund_rate_by_sale_month(_items(raw), staging.stg_order_item_refunds(raw.refunds))


def refund_delay_by_product(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return products.refund_delay_by_product(_items(raw), staging.stg_order_item_refunds(raw.refunds))


def product_mix_share(spark: SparkSession, root: str) -> DataFrame:
    return products.product_mix_share(_items(_raw(spark, root)))


def cross_sell_pairs(spark: SparkSession, root: str) -> DataFrame:
    return products.cross_sell_pairs(_items(_raw(spark, root)))


def cross_sell_attach_rate(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return products.cross_sell_attach_rate(_orders(raw), _items(raw))


def monthly_product_aov(spark: SparkSession, root: str) -> DataFrame:
    return products.monthly_product_aov(_orders(_raw(spark, root)))


def product_launch_ramp(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return products.product_launch_ramp(staging.stg_products(raw.products), _items(raw))


def top_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    return products.top_products_by_month(_items(_raw(spark, root)))


# Source health.


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.raw_table_profile(_raw(spark, root).all())


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_rows_report(_raw(spark, root).all())


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audit.key_conflicts_report(_raw(spark, root).all())


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return audit.orphan_references(_raw(spark, root).all())


def order_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return audit.order_item_reconciliation(raw.orders, raw.items)


def unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return audit.unparseable_timestamps(_raw(spark, root).all())


# Tables whose ids grow with arrival, so lateness can be read from id order.
ARRIVAL_ORDERED_TABLES = tuple(t for t in RAW_TABLES if t != "products")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return audit.late_arrivals_report({t: raw.table(t) for t in ARRIVAL_ORDERED_TABLES})



# Result SQL (DuckDB, raw tables as views) of the reports whose result is fixed.


def _conversion(keys: str, where: str = "TRUE") -> str:
    """Sessions, matched distinct orders and revenue (0.0 when none) per session group."""
    return with_staging(
        f"""
SELECT {keys}, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  COALESCE(SUM(o.gross_revenue), 0.0) AS gross_revenue,
  COUNT(DISTINCT o.order_id) / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS conversion_rate,
  COALESCE(SUM(o.gross_revenue), 0.0) / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS revenue_per_session
FROM stg_sessions s LEFT JOIN stg_orders o ON s.website_session_id = o.website_session_id
WHERE {where}
GROUP BY ALL
"""
    )


CHANNEL_PERFORMANCE_MONTHLY_SQL = _conversion("s.session_month, s.channel")
NEW_VS_REPEAT_CONVERSION_SQL = _conversion("s.session_month, s.visitor_type")
CAMPAIGN_DEVICE_CONVERSION_SQL = (
    "SELECT utm_source, utm_campaign, device_type, sessions, orders, conversion_rate, gross_revenue FROM ("
    + _conversion("s.utm_source, s.utm_campaign, s.device_type")
    + ")"
)
UTM_CONTENT_PERFORMANCE_SQL = (
    "SELECT utm_content, sessions, orders, conversion_rate, gross_revenue FROM ("
    + _conversion("s.utm_content")
    + ")"
)
TRAFFIC_BY_WEEKDAY_HOUR_SQL = (
    "SELECT day_of_week, hour_of_day, sessions, orders, conversion_rate FROM ("
    + _conversion(
        "CAST(dayofweek(s.created_at) + 1 AS BIGINT) AS day_of_week, CAST(hour(s.created_at) AS BIGINT) AS hour_of_day",
        "s.created_at IS NOT NULL",
    )
    + ") WHERE sessions > 0"
)

WEEKLY_TRAFFIC_TREND_SQL = with_staging(
    """
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, utm_source,
  COUNT(DISTINCT website_session_id) AS sessions
FROM stg_sessions WHERE created_at IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT website_session_id) > 0
"""
)

REFERER_HOST_BREAKDOWN_SQL = """
SELECT CASE WHEN http_referer IS NULL THEN 'direct'
    WHEN contains(http_referer, '://') THEN lower(regexp_extract(http_referer, '^.*?://([^/?]*)', 1))
    ELSE lower(http_referer) END AS referer_host,
  utm_source IS NOT NULL AS is_tagged, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions GROUP BY ALL
"""

BRAND_SHARE_MONTHLY_SQL = with_staging(
    """
SELECT session_month, utm_source,
  COUNT(DISTINCT website_session_id) FILTER (WHERE utm_campaign = 'brand') AS brand_sessions,
  COUNT(DISTINCT website_session_id) FILTER (WHERE utm_campaign = 'nonbrand') AS nonbrand_sessions,
  brand_sessions / NULLIF(brand_sessions + nonbrand_sessions, 0) AS brand_share
FROM stg_sessions WHERE utm_source IN ('gsearch', 'bsearch') AND session_month IS NOT NULL
GROUP BY ALL
"""
)

CUSTOMER_VALUE_SQL = with_staging(
    """
SELECT user_id, COUNT(DISTINCT order_id) AS orders, MIN(created_at) AS first_order_at,
  MAX(created_at) AS last_order_at, SUM(gross_revenue) AS total_revenue,
  COUNT(DISTINCT order_id) >= 2 AS is_repeat_buyer
FROM stg_orders WHERE user_id IS NOT NULL GROUP BY user_id
"""
)

_KNOWN_ORDERS = "user_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL"

REPEAT_PURCHASE_BY_COHORT_SQL = with_staging(
    f"""
SELECT cohort_month, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_rate
FROM (SELECT user_id, CAST(date_trunc('month', MIN(created_at)) AS DATE) AS cohort_month,
        COUNT(DISTINCT order_id) AS n
      FROM stg_orders WHERE {_KNOWN_ORDERS} GROUP BY user_id)
GROUP BY cohort_month
"""
)

VISITOR_RETENTION_COHORTS_SQL = with_staging(
    """
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.session_month) AS BIGINT) AS months_since,
  COUNT(DISTINCT a.user_id) AS active_users, ANY_VALUE(z.cohort_size) AS cohort_size,
  COUNT(DISTINCT a.user_id) / ANY_VALUE(z.cohort_size) AS retention
FROM (SELECT DISTINCT user_id, session_month FROM stg_sessions
      WHERE user_id IS NOT NULL AND session_month IS NOT NULL) a
JOIN (SELECT user_id, MIN(session_month) AS cohort_month FROM stg_sessions
      WHERE user_id IS NOT NULL AND session_month IS NOT NULL GROUP BY user_id) c USING (user_id)
JOIN (SELECT cohort_month, COUNT(*) AS cohort_size FROM (
        SELECT user_id, MIN(session_month) AS cohort_month FROM stg_sessions
        WHERE user_id IS NOT NULL AND session_month IS NOT NULL GROUP BY user_id) GROUP BY 1) z
  USING (cohort_month)
GROUP BY 1, 2
"""
)

DAYS_BETWEEN_ORDERS_SQL = with_staging(
    f"""
SELECT user_id, order_id, prev_order_id, days_since_prev FROM (
  SELECT user_id, order_id,
    lag(order_id) OVER w AS prev_order_id,
    (epoch(t) - epoch(lag(t) OVER w)) / 86400.0 AS days_since_prev
  FROM (SELECT arg_min(user_id, (created_at, user_id)) AS user_id, order_id, MIN(created_at) AS t
        FROM stg_orders WHERE {_KNOWN_ORDERS} GROUP BY order_id)
  WINDOW w AS (PARTITION BY user_id ORDER BY t, order_id))
WHERE prev_order_id IS NOT NULL
"""
)

REPEAT_SESSION_GAP_SQL = with_staging(
    """
SELECT user_id, first_session_id, second_session_id, gap_days FROM (
  SELECT user_id, website_session_id AS second_session_id,
    lag(website_session_id) OVER w AS first_session_id,
    (epoch(t) - epoch(lag(t) OVER w)) / 86400.0 AS gap_days,
    row_number() OVER w AS rn
  FROM (SELECT arg_min(user_id, (created_at, user_id)) AS user_id, website_session_id, MIN(created_at) AS t FROM stg_sessions
        WHERE user_id IS NOT NULL AND website_session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY website_session_id)
  WINDOW w AS (PARTITION BY user_id ORDER BY t, website_session_id))
WHERE rn = 2
"""
)

FIRST_TOUCH_ATTRIBUTION_SQL = with_staging(
    """
SELECT f.first_channel, COUNT(DISTINCT f.user_id) AS users, COUNT(DISTINCT o.user_id) AS buyers,
  COUNT(DISTINCT o.order_id) AS orders, COALESCE(SUM(o.gross_revenue), 0.0) AS gross_revenue
FROM (SELECT user_id, arg_min_null(channel, (created_at, website_session_id, channel)) AS first_channel
      FROM stg_sessions WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id) f
LEFT JOIN (SELECT * FROM stg_orders WHERE user_id IS NOT NULL) o USING (user_id)
GROUP BY f.first_channel
"""
)

SESSIONS_BEFORE_FIRST_ORDER_SQL = with_staging(
    f"""
SELECT sessions_until_order, COUNT(*) AS buyers, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM (
  SELECT f.user_id, COUNT(DISTINCT s.website_session_id) AS sessions_until_order
  FROM (SELECT user_id, MIN(created_at) AS first_order_at FROM stg_orders WHERE {_KNOWN_ORDERS} GROUP BY user_id) f
  LEFT JOIN stg_sessions s ON s.user_id = f.user_id AND s.created_at IS NOT NULL AND s.created_at <= f.first_order_at
  GROUP BY f.user_id)
GROUP BY sessions_until_order
"""
)

TIME_TO_ORDER_SQL = with_staging(
    """
SELECT DISTINCT ON (o.order_id) o.order_id, o.website_session_id, CAST(epoch(o.created_at) - epoch(s.t) AS BIGINT) AS seconds_to_order
FROM (SELECT * FROM stg_orders WHERE order_id IS NOT NULL AND website_session_id IS NOT NULL AND created_at IS NOT NULL) o
JOIN (SELECT website_session_id, MIN(created_at) AS t FROM stg_sessions
      WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1) s USING (website_session_id)
ORDER BY o.order_id, o.created_at, o.website_session_id
"""
)

_FLAGS = """
SELECT website_session_id,
  arg_min_null(pageview_url, (created_at, website_pageview_id, pageview_url IS NULL, pageview_url)) FILTER (WHERE created_at IS NOT NULL) AS landing_page,
  COUNT(DISTINCT website_pageview_id) AS pageviews,
  CAST(MAX(CASE WHEN funnel_step = 'products' THEN 1 ELSE 0 END) AS BIGINT) AS saw_products,
  CAST(MAX(CASE WHEN funnel_step = 'product_detail' THEN 1 ELSE 0 END) AS BIGINT) AS saw_product_detail,
  CAST(MAX(CASE WHEN funnel_step = 'cart' THEN 1 ELSE 0 END) AS BIGINT) AS saw_cart,
  CAST(MAX(CASE WHEN funnel_step = 'shipping' THEN 1 ELSE 0 END) AS BIGINT) AS saw_shipping,
  CAST(MAX(CASE WHEN funnel_step = 'billing' THEN 1 ELSE 0 END) AS BIGINT) AS saw_billing,
  CAST(MAX(CASE WHEN funnel_step = 'converted' THEN 1 ELSE 0 END) AS BIGINT) AS converted
FROM stg_pageviews WHERE website_session_id IS NOT NULL GROUP BY website_session_id
"""
SESSION_FUNNEL_FLAGS_SQL = with_staging(_FLAGS)

FUNNEL_BY_LANDING_PAGE_SQL = with_staging(
    """
SELECT m.session_month, f.landing_page, COUNT(*) AS sessions,
  CAST(SUM(saw_products) AS BIGINT) AS to_products, CAST(SUM(saw_product_detail) AS BIGINT) AS to_product_detail,
  CAST(SUM(saw_cart) AS BIGINT) AS to_cart, CAST(SUM(saw_shipping) AS BIGINT) AS to_shipping,
  CAST(SUM(saw_billing) AS BIGINT) AS to_billing, CAST(SUM(converted) AS BIGINT) AS to_thank_you
FROM flags f LEFT JOIN (SELECT website_session_id, MIN(session_month) AS session_month FROM stg_sessions
  WHERE website_session_id IS NOT NULL GROUP BY 1) m USING (website_session_id)
GROUP BY ALL
""",
    flags=_FLAGS,
)

_LANDINGS = """
SELECT website_session_id, arg_min_null(pageview_url, (created_at, website_pageview_id, pageview_url IS NULL, pageview_url)) AS landing_page,
  MIN(created_at) AS landed_at
FROM stg_pageviews WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
"""
_DEPTH = """
SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pageviews
FROM stg_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1
"""

LANDING_PAGE_TEST_SQL = with_staging(
    f"""
SELECT l.landing_page, COUNT(DISTINCT l.website_session_id) AS sessions,
  COUNT(DISTINCT l.website_session_id) FILTER (WHERE d.pageviews = 1) AS bounced_sessions,
  bounced_sessions / sessions AS bounce_rate, COUNT(DISTINCT o.order_id) AS orders,
  COUNT(DISTINCT o.order_id) / sessions AS conversion_rate
FROM landings l JOIN depth d USING (website_session_id)
LEFT JOIN shop_orders o ON o.website_session_id = l.website_session_id
WHERE l.landed_at >= TIMESTAMP '{LANDING_TEST_START}' AND l.landed_at < TIMESTAMP '{LANDING_TEST_END}'
GROUP BY l.landing_page
""",
    landings=_LANDINGS,
    depth=_DEPTH,
)

BOUNCE_RATE_BY_LANDING_MONTH_SQL = with_staging(
    """
SELECT CAST(date_trunc('month', l.landed_at) AS DATE) AS landing_month, l.landing_page, COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE d.pageviews = 1) AS bounced_sessions, bounced_sessions / sessions AS bounce_rate
FROM landings l JOIN depth d USING (website_session_id)
GROUP BY ALL
""",
    landings=_LANDINGS,
    depth=_DEPTH,
)

BILLING_PAGE_TEST_SQL = with_staging(
    """
SELECT v.billing_version, COUNT(DISTINCT v.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  COUNT(DISTINCT o.order_id) / COUNT(DISTINCT v.website_session_id) AS conversion_rate
FROM (SELECT website_session_id,
        arg_min_null(pageview_url, (created_at IS NULL, created_at, website_pageview_id)) AS billing_version
      FROM website_pageviews WHERE website_session_id IS NOT NULL AND pageview_url IN ('/billing', '/billing-2')
      GROUP BY 1) v
LEFT JOIN shop_orders o ON o.website_session_id = v.website_session_id
GROUP BY 1
"""
)

PRODUCT_PAGE_CLICKTHROUGH_SQL = with_staging(
    """
SELECT p.product_page, COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE c.last_cart IS NOT NULL AND c.last_cart > p.seen) AS to_cart,
  to_cart / COUNT(*) AS clickthrough_rate
FROM (SELECT website_session_id, pageview_url AS product_page, MIN((created_at, website_pageview_id)) AS seen
      FROM stg_pageviews WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
        AND funnel_step = 'product_detail' GROUP BY 1, 2) p
LEFT JOIN (SELECT website_session_id, MAX((created_at, website_pageview_id)) AS last_cart
      FROM stg_pageviews WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
        AND pageview_url = '/cart' GROUP BY 1) c USING (website_session_id)
GROUP BY 1
"""
)

PAGEVIEWS_PER_SESSION_SQL = with_staging(
    """
SELECT pageviews, COUNT(*) AS sessions, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM depth GROUP BY pageviews
""",
    depth=_DEPTH,
)

SESSION_DURATION_SQL = with_staging(
    """
SELECT website_session_id, MIN(created_at) AS first_seen, MAX(created_at) AS last_seen,
  CAST(epoch(MAX(created_at)) - epoch(MIN(created_at)) AS BIGINT) AS duration_seconds,
  COUNT(DISTINCT website_pageview_id) AS pageviews
FROM stg_pageviews WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
"""
)

EXIT_PAGES_SQL = with_staging(
    """
SELECT exit_page, COUNT(*) AS sessions, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM (
  SELECT website_session_id, arg_max_null(pageview_url, (created_at, website_pageview_id, pageview_url IS NOT NULL, pageview_url)) AS exit_page
  FROM stg_pageviews WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1)
GROUP BY exit_page
"""
)

PAGE_TRANSITIONS_SQL = with_staging(
    """
SELECT from_url, to_url, COUNT(*) AS transitions, COUNT(DISTINCT website_session_id) AS sessions FROM (
  SELECT website_session_id, lag(pageview_url) OVER w AS from_url, pageview_url AS to_url,
    row_number() OVER w AS rn
  FROM (SELECT website_session_id, website_pageview_id, MIN(created_at) AS created_at,
          arg_min_null(pageview_url, (created_at, pageview_url IS NULL, pageview_url)) AS pageview_url
        FROM stg_pageviews
        WHERE website_session_id IS NOT NULL AND website_pageview_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id))
WHERE rn > 1
GROUP BY ALL
"""
)

CRAWLER_SESSIONS_SQL = with_staging(
    """
SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pageviews, MIN(created_at) AS first_seen,
  MAX(created_at) AS last_seen, COUNT(DISTINCT pageview_url) AS distinct_urls
FROM stg_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT website_pageview_id) > 200
"""
)

MONTHLY_REVENUE_GROWTH_SQL = with_staging(
    """
SELECT m.order_month, m.orders, m.gross_revenue, m.gross_profit, p.gross_revenue AS prev_month_revenue,
  (m.gross_revenue - p.gross_revenue) / NULLIF(p.gross_revenue, 0) AS growth_rate
FROM monthly m LEFT JOIN monthly p ON p.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)
""",
    monthly="""SELECT order_month, COUNT(DISTINCT order_id) AS orders, SUM(gross_revenue) AS gross_revenue,
  SUM(gross_profit) AS gross_profit FROM stg_orders WHERE order_month IS NOT NULL GROUP BY 1""",
)

DAILY_REVENUE_RUNNING_TOTAL_SQL = with_staging(
    """
SELECT d.order_date, d.gross_revenue,
  SUM(d.gross_revenue) OVER (ORDER BY d.order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
  (SELECT SUM(x.gross_revenue) FROM daily x WHERE x.order_date BETWEEN d.order_date - 6 AND d.order_date) AS revenue_7d
FROM daily d
""",
    daily="""SELECT order_date, COALESCE(SUM(gross_revenue), 0.0) AS gross_revenue FROM stg_orders
  WHERE order_date IS NOT NULL GROUP BY 1""",
)

ORDERS_BY_WEEKDAY_SQL = with_staging(
    """
SELECT day_of_week, COUNT(DISTINCT order_id) AS orders, COALESCE(SUM(gross_revenue), 0.0) AS gross_revenue,
  COALESCE(SUM(gross_revenue), 0.0) / NULLIF(COUNT(DISTINCT order_id), 0) AS aov
FROM stg_orders WHERE day_of_week IS NOT NULL GROUP BY 1
"""
)

YEARLY_BUSINESS_SUMMARY_SQL = with_staging(
    """
SELECT y.year, COALESCE(s.sessions, 0) AS sessions, COALESCE(o.orders, 0) AS orders,
  COALESCE(o.orders, 0) / NULLIF(COALESCE(s.sessions, 0), 0) AS conversion_rate,
  COALESCE(o.gross_revenue, 0.0) AS gross_revenue, COALESCE(o.gross_profit, 0.0) AS gross_profit,
  COALESCE(o.gross_revenue, 0.0) / NULLIF(COALESCE(s.sessions, 0), 0) AS revenue_per_session,
  COALESCE(o.gross_revenue, 0.0) / NULLIF(COALESCE(o.orders, 0), 0) AS aov,
  COALESCE(r.refund_amount, 0.0) AS refund_amount
FROM (SELECT session_year AS year FROM stg_sessions WHERE session_year IS NOT NULL
      UNION SELECT order_year FROM stg_orders WHERE order_year IS NOT NULL
      UNION SELECT year(refund_date) FROM stg_order_item_refunds WHERE refund_date IS NOT NULL) y
LEFT JOIN (SELECT session_year AS year, COUNT(DISTINCT website_session_id) AS sessions FROM stg_sessions GROUP BY 1) s USING (year)
LEFT JOIN (SELECT order_year AS year, COUNT(DISTINCT order_id) AS orders, SUM(gross_revenue) AS gross_revenue,
             SUM(gross_profit) AS gross_profit FROM stg_orders GROUP BY 1) o USING (year)
LEFT JOIN (SELECT year(refund_date) AS year, SUM(refund_amount) AS refund_amount FROM stg_order_item_refunds
           GROUP BY 1) r USING (year)
"""
)

REFUND_RATE_BY_SALE_MONTH_SQL = with_staging(
    """
SELECT i.item_month, i.product_id, COUNT(*) AS items_sold, COUNT(r.order_item_id) AS refunded_items,
  COUNT(r.order_item_id) / COUNT(*) AS refund_rate, COALESCE(SUM(r.amount), 0.0) AS refunded_amount
FROM (SELECT DISTINCT item_month, product_id, order_item_id FROM stg_order_items
      WHERE order_item_id IS NOT NULL AND item_month IS NOT NULL AND product_id IS NOT NULL) i
LEFT JOIN (SELECT order_item_id, SUM(refund_amount_usd) AS amount FROM order_item_refunds
           WHERE order_item_id IS NOT NULL GROUP BY 1) r USING (order_item_id)
GROUP BY 1, 2
"""
)

REFUND_DELAY_BY_PRODUCT_SQL = with_staging(
    """
SELECT i.product_id, COUNT(*) AS refunds, AVG(r.refund_date - i.item_date) AS mean_delay_days,
  CAST(MAX(r.refund_date - i.item_date) AS BIGINT) AS max_delay_days
FROM stg_order_item_refunds r JOIN stg_order_items i USING (order_item_id)
WHERE r.refund_date IS NOT NULL AND i.item_date IS NOT NULL AND i.product_id IS NOT NULL
GROUP BY 1
"""
)

PRODUCT_MIX_SHARE_SQL = with_staging(
    """
SELECT item_month, product_id, items_sold, item_revenue,
  items_sold / SUM(items_sold) OVER (PARTITION BY item_month) AS item_share,
  item_revenue / NULLIF(SUM(item_revenue) OVER (PARTITION BY item_month), 0) AS revenue_share
FROM (SELECT item_month, product_id, COUNT(*) AS items_sold, SUM(item_revenue) AS item_revenue
      FROM stg_order_items WHERE order_item_id IS NOT NULL AND item_month IS NOT NULL GROUP BY 1, 2)
"""
)

CROSS_SELL_PAIRS_SQL = """
SELECT p.product_id AS primary_product_id, c.product_id AS cross_sell_product_id,
  COUNT(DISTINCT p.order_id) AS orders
FROM order_items p JOIN order_items c ON p.order_id = c.order_id
WHERE p.is_primary_item = 1 AND c.is_primary_item = 0 AND p.product_id IS NOT NULL AND c.product_id IS NOT NULL
GROUP BY 1, 2
"""

CROSS_SELL_ATTACH_RATE_SQL = with_staging(
    """
SELECT order_month, primary_product_id, COUNT(DISTINCT order_id) AS orders,
  COUNT(DISTINCT order_id) FILTER (WHERE order_id IN (SELECT order_id FROM order_items WHERE is_primary_item = 0))
    AS orders_with_cross_sell,
  orders_with_cross_sell / COUNT(DISTINCT order_id) AS attach_rate
FROM stg_orders WHERE order_id IS NOT NULL AND order_month IS NOT NULL GROUP BY 1, 2
"""
)

MONTHLY_PRODUCT_AOV_SQL = with_staging(
    """
SELECT order_month, primary_product_id,
  CASE primary_product_id WHEN 1 THEN 'Mr. Fuzzy' WHEN 2 THEN 'Love Bear' WHEN 3 THEN 'Sugar Panda'
    ELSE 'Mini Bear' END AS product_short_name,
  COUNT(DISTINCT order_id) AS orders, SUM(gross_revenue) AS gross_revenue,
  SUM(gross_revenue) / NULLIF(COUNT(DISTINCT order_id), 0) AS aov,
  SUM(items_purchased) / NULLIF(COUNT(DISTINCT order_id), 0) AS items_per_order
FROM stg_orders WHERE order_month IS NOT NULL GROUP BY 1, 2
"""
)

PRODUCT_LAUNCH_RAMP_SQL = with_staging(
    """
SELECT product_id, week_since_launch, COUNT(order_item_id) AS items_sold, SUM(item_revenue) AS item_revenue FROM (
  SELECT i.product_id, i.order_item_id, i.item_revenue,
    CAST(floor((epoch(i.created_at) - epoch(p.launch_date)) / 604800) + 1 AS BIGINT) AS week_since_launch
  FROM stg_order_items i JOIN stg_products p USING (product_id)
  WHERE i.created_at IS NOT NULL AND p.launch_date IS NOT NULL)
WHERE week_since_launch BETWEEN 1 AND 12
GROUP BY 1, 2
"""
)

def _profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            c = field.name
            text = field.dataType.simpleString() == "string"
            empty = f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if text else "0"
            null_text = f"COUNT(*) FILTER (WHERE {c} = 'NULL')" if text else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) - COUNT({c}) AS null_count, CAST({empty} AS BIGINT) AS empty_count, "
                f"CAST({null_text} AS BIGINT) AS null_text_count, COUNT(DISTINCT {c}) AS distinct_count FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


RAW_TABLE_PROFILE_SQL = _profile_sql()

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows "
    f"FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL)"
    for t in RAW_TABLES
)

KEY_CONFLICTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {id_column(t)} AS id, SUM(n) AS rows, COUNT(*) AS versions "
    f"FROM (SELECT *, COUNT(*) AS n FROM {t} WHERE {id_column(t)} IS NOT NULL GROUP BY ALL) "
    f"GROUP BY {id_column(t)} HAVING COUNT(*) > 1"
    for t in RAW_TABLES
)

ORPHAN_REFERENCES_SQL = "\nUNION ALL ".join(
    f"SELECT '{child}' AS child_column, '{parent}' AS parent_column, "
    f"COUNT(*) FILTER (WHERE c.{child.split('.')[1]} IS NULL) AS null_refs, "
    f"COUNT(*) FILTER (WHERE c.{child.split('.')[1]} IS NOT NULL AND c.{child.split('.')[1]} NOT IN "
    f"(SELECT {parent.split('.')[1]} FROM {parent.split('.')[0]} WHERE {parent.split('.')[1]} IS NOT NULL)) AS orphan_rows, "
    f"COUNT(DISTINCT c.{child.split('.')[1]}) FILTER (WHERE c.{child.split('.')[1]} NOT IN "
    f"(SELECT {parent.split('.')[1]} FROM {parent.split('.')[0]} WHERE {parent.split('.')[1]} IS NOT NULL)) AS orphan_values "
    f"FROM {child.split('.')[0]} c"
    for child, parent in audit.REFERENCES
)

ORDER_ITEM_RECONCILIATION_SQL = """
SELECT * FROM (
  SELECT h.order_id, h.items_purchased, COALESCE(i.item_rows, 0) AS item_rows, h.price_usd,
    CASE WHEN i.item_rows IS NULL THEN 0.0 ELSE i.item_revenue END AS item_revenue, h.cogs_usd,
    CASE WHEN i.item_rows IS NULL THEN 0.0 ELSE i.item_cogs END AS item_cogs
  FROM (SELECT order_id, arg_min_null(items_purchased, (price_usd IS NULL, price_usd, created_at, website_session_id,
          user_id, primary_product_id, items_purchased, cogs_usd)) AS items_purchased,
          arg_min_null(price_usd, (price_usd IS NULL, price_usd, created_at, website_session_id,
          user_id, primary_product_id, items_purchased, cogs_usd)) AS price_usd,
          arg_min_null(cogs_usd, (price_usd IS NULL, price_usd, created_at, website_session_id,
          user_id, primary_product_id, items_purchased, cogs_usd)) AS cogs_usd
        FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id) h
  LEFT JOIN (SELECT order_id, COUNT(*) AS item_rows, SUM(price_usd) AS item_revenue, SUM(cogs_usd) AS item_cogs
             FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL) GROUP BY order_id) i USING (order_id))
WHERE COALESCE(items_purchased <> item_rows, TRUE)
   OR COALESCE(abs(price_usd - item_revenue) > 0.005, TRUE)
   OR COALESCE(abs(cogs_usd - item_cogs) > 0.005, TRUE)
"""

UNPARSEABLE_TIMESTAMPS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {id_column(t)} AS id, created_at AS raw_value FROM {t} "
    f"WHERE created_at IS NOT NULL AND ({duckdb_parse('created_at')}) IS NULL"
    for t in RAW_TABLES
)

LATE_ARRIVALS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, id, created_at, CAST(m - epoch(created_at) AS BIGINT) AS lateness_seconds FROM (
  SELECT id, created_at, MAX(epoch(created_at)) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT {id_column(t)} AS id, {duckdb_parse('created_at')} AS created_at FROM {t})
  WHERE id IS NOT NULL AND created_at IS NOT NULL)
WHERE m - epoch(created_at) > 3600"""
    for t in ARRIVAL_ORDERED_TABLES
)
