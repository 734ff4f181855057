"""The shop's business rules as column expressions.

Labels and URL lists are arguments with the shop's values as defaults, so the same
operators serve another shop with other pages or products.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short labels of the four plush toys by product id; any other id, NULL included, is the
# default label.
PRODUCT_SHORT_NAMES: Mapping[int, str] = {1: "Mr. Fuzzy", 2: "Love Bear", 3: "Sugar Panda"}
DEFAULT_SHORT_NAME = "Mini Bear"

# Funnel steps by exact page URL, in matching order.  A URL containing BILLING_MARKER is
# the billing step; anything else is OTHER_STEP.
LANDING_PAGES = ("/home", "/lander-1", "/lander-2", "/lander-3", "/lander-4", "/lander-5")
PRODUCTS_PAGE = "/products"
PRODUCT_PAGES = (
    "/the-original-mr-fuzzy",
    "/the-forever-love-bear",
    "/the-birthday-sugar-panda",
    "/the-hudson-river-mini-bear",
)
CART_PAGE = "/cart"
SHIPPING_PAGE = "/shipping"
BILLING_MARKER = "billing"
THANK_YOU_PAGE = "/thank-you-for-your-order"
OTHER_STEP = "other"

# Paid search sources and campaigns that form their own channel, e.g. gsearch_brand.
SEARCH_SOURCES = ("gsearch", "bsearch")
SEARCH_CAMPAIGNS = ("brand", "nonbrand")
SOCIAL_SOURCE = "socialbook"
# Source values meaning the visit came direct; the four-letter text NULL is one of them.
DIRECT_SOURCES = ("direct", "NULL")

# Defaults for missing attribution columns.
ATTRIBUTION_DEFAULTS = {
    "utm_source": "direct",
    "utm_campaign": "none",
    "utm_content": "none",
    "device_type": "unknown",
    "http_referer": "direct",
}


def channel(
    utm_source: Column,
    utm_campaign: Column,
    http_referer: Column,
    search_sources: Sequence[str] = SEARCH_SOURCES,
    search_campaigns: Sequence[str] = SEARCH_CAMPAIGNS,
    social_source: str = SOCIAL_SOURCE,
    direct_sources: Sequence[str] = DIRECT_SOURCES,
) -> Column:
    """Marketing channel from the raw (not defaulted) attribution columns.

    First match wins, case-sensitive, no trimming: a search source with a brand or
    nonbrand campaign is ``<source>_<campaign>``; the social source is its own channel;
    a direct source or a missing referer is ``direct``; anything else ``other``.
    """
    expr = None
    for source in search_sources:
        for campaign in search_campaigns:
            cond = (utm_source == source) & (utm_campaign == campaign)
            label = F.lit(f"{source}_{campaign}")
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(utm_source == social_source, F.lit(social_source))
    expr = expr.when(utm_source.isin(*direct_sources) | http_referer.isNull(), F.lit("direct"))
    return expr.otherwise(F.lit("other"))


def funnel_step(url: Column) -> Column:
    """Funnel step of a page URL; exact, case-sensitive match, first match wins."""
    return (
        F.when(url.isin(*LANDING_PAGES), F.lit("landing"))
        .when(url == PRODUCTS_PAGE, F.lit("products"))
        .when(url.isin(*PRODUCT_PAGES), F.lit("product_detail"))
        .when(url == CART_PAGE, F.lit("cart"))
        .when(url == SHIPPING_PAGE, F.lit("shipping"))
        .when(url.contains(BILLING_MARKER), F.lit("billing"))
        .when(url == THANK_YOU_PAGE, F.lit("converted"))
        .otherwise(F.lit(OTHER_STEP))
    )


def product_short_name(
    product_id: Column,
    names: Mapping[int, str] = PRODUCT_SHORT_NAMES,
    default: str = DEFAULT_SHORT_NAME,
) -> Column:
    """Fixed short label per product id."""
    expr = None
    for pid, label in names.items():
        expr = F.when(product_id == pid, F.lit(label)) if expr is None else expr.when(
            product_id == pid, F.lit(label)
        )
    return expr.otherwise(F.lit(default))


def visitor_type(is_repeat_session: Column) -> Column:
    """``new`` for a first visit (flag 0); anything else, NULL included, ``returning``."""
    return F.when(is_repeat_session == 0, F.lit("new")).otherwise(F.lit("returning"))


def flag(condition: Column) -> Column:
    """0/1 as a long; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("long")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Ratio as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
