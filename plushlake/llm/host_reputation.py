"""Host reputation for URL filtering, by empirical Bayes over labelled page outcomes.

The share of good pages of a host is shrunk towards that of its registered domain, which is
shrunk towards its suffix, which is shrunk towards all pages.  How strongly is estimated from
the outcomes themselves: hosts that differ little from their domain are shrunk more.  A page
is allowed if the lower bound of its host's posterior share is high enough, unless a rule of
the operator decides.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plushlake.llm.storage import saved

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Suffixes of more than one label under which anybody can register a domain.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "gov.uk", "org.au", "org.uk")


@dataclass(frozen=True)
class Rule:
    """Decides for a host with all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for NULL and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path up to a query or fragment; empty for NULL and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of its text and verdict, or NULL."""
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*found, nothing)


def _strength(groups: DataFrame, prior: str) -> float:
    """How many pages the prior of a level weighs, by the method of moments.

    With intraclass correlation rho, a group's squared distance from its prior is on average
    1 + (n - 1) rho times that of independent pages.
    """
    m = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), F.col(prior)))
    excess = F.col("pages") * F.pow(F.try_divide(F.col("good"), F.col("pages")) - m, 2) / (m * (1 - m))
    row = groups.where("pages > 0").agg(F.sum(excess - 1).alias("over"), F.sum(F.col("pages") - 1).alias("free")).first()
    if not row["free"]:
        return 1.0
    rho = min(0.999, max(1e-4, row["over"] / row["free"]))
    return (1 - rho) / rho


def host_reputation(outcomes: DataFrame, hosts: DataFrame, deviations: float = 1.645) -> DataFrame:
    """One row per distinct host with its posterior share of good pages and lower bound.

    outcomes: host, good (boolean; NULL rows don't count).  hosts: a column host; hosts without
    outcomes get what their domain or suffix suggests.  The bound lies ``deviations`` posterior
    standard deviations below the mean.  NULL hosts count as the empty host.
    """
    host = F.coalesce("host", F.lit("")).alias("host")
    counted = outcomes.where("good is not null").select(host, F.lit(1).alias("page"), F.col("good").cast("int").alias("good"))
    seen = hosts.select(host, F.lit(0).alias("page"), F.lit(0).alias("good"))
    name = F.regexp_replace("host", r"^.*@|:\d*$|\.$", "")
    ends = "|".join(s.replace(".", r"\.") for s in LONG_SUFFIXES)
    domain = F.regexp_extract(name, rf"([^.]+\.)({ends}|[^.]+)$", 0)
    table = saved(
        counted.unionByName(seen).groupBy("host").agg(F.sum("page").alias("pages"), F.sum("good").alias("good"))
        .withColumn("domain", F.when(domain == "", name).otherwise(domain))
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")),
        "host-outcomes",
    )
    total = table.agg(F.sum("good").alias("good"), F.sum("pages").alias("pages")).first()
    # One page of each outcome keeps the overall share away from 0 and 1.
    prior = F.lit(((total["good"] or 0) + 1) / ((total["pages"] or 0) + 2))
    parent: DataFrame | None = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] if above is None else [level, above]
        groups = table.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        groups = groups.withColumn("prior", prior) if parent is None else groups.join(parent, above)
        weight = _strength(groups, "prior")
        a, b = F.col("good") + weight * F.col("prior"), F.col("pages") - F.col("good") + weight * (1 - F.col("prior"))
        groups = groups.withColumns({"a": a, "b": b})
        parent = groups.select(level, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior"))
    n = F.col("a") + F.col("b")
    mean = F.col("a") / n
    bound = mean - deviations * F.sqrt(F.col("a") * F.col("b") / (n * n * (n + 1)))
    return groups.select("host", "pages", mean.alias("good_share"), bound.alias("good_bound"))


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), min_good: float = 0.6
) -> DataFrame:
    """page_id, host, path, rule, verdict, good_share and good_bound for every row of ``pages``.

    pages: page_id, url.  outcomes: url, good.  Verdict is ``allow`` or ``block``: that of the
    longest fitting rule, else by whether the host's bound reaches ``min_good``.  Repeated rows
    stay; a NULL or malformed URL has empty host and path and is judged as the empty host.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = saved(
        host_reputation(outcomes.select(url_host(F.col("url")).alias("host"), "good"), parts.select("host")), "host-reputation"
    )
    by_host = F.when(F.col("good_bound") >= min_good, "allow").otherwise("block")
    ruled = longest_rule(F.col("host"), F.col("path"), rules)
    return parts.join(known, "host").withColumn("ruled", ruled).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", by_host).alias("verdict"), "good_share", "good_bound",
    )
