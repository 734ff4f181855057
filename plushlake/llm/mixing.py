"""Sampling documents so that their tokens meet target shares, by iterative proportional fitting.

Tokens are summed by cell (source, language, topic).  The cells' weights are raked: scaled to
the target shares of one dimension after another until all hold together.  No cell can give more
tokens than it has; others of the same source, language or topic take over what it lacks.  A value that
has too little for its target gives all of it, and the other values share out the rest, so a scarce
one never makes the sample smaller.  A document is then kept with the probability that turns its cell's tokens into its weight.  Everything runs as
DataFrame expressions; only cells, never documents, are raked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plushlake.llm.storage import saved

DIMENSIONS = ("source", "lang", "topic")
RESULTS = ("tokens", "mix_topic", "keep_probability", "sampled")
# Text forms that stand for the topic where documents carry none, with the pattern of each.
TOPIC_PATTERNS = {
    "contact": r"[\w.]+@[\w.]+\.\w|\(\d{3}\) \d{3}-\d{4}",
    "licence": r"(?i)licen[sc]e|copyright|all rights reserved",
    "table": r" \| \S+ \| ",
}


def text_topic(text: Column, patterns: dict[str, str] = TOPIC_PATTERNS) -> Column:
    """The first topic whose pattern occurs in the text, else ``prose``; also for NULL text."""
    return F.coalesce(*[F.when(text.rlike(p), F.lit(name)) for name, p in patterns.items()], F.lit("prose"))


def rake(cells: DataFrame, rounds: int = 12, tolerance: float = 1e-3) -> tuple[DataFrame, float]:
    """Fit column ``weight`` to the targets in ``target_<dimension>``, starting from ``tokens``.

    Targets are shares of each cell's value in that dimension; no weight gets above the cell's
    ``room``.  Stops when no value is off its target by more than ``tolerance`` of it, or after
    ``rounds`` passes over all dimensions, where targets contradict each other or the room is too
    small.  Also returns how far the worst value is off.
    """
    fitted, worst = cells.withColumn("free", F.col("tokens").cast("double")), 0.0
    for done in range(1, rounds + 1):
        for d in DIMENSIONS:
            # With the cells in the order in which a growing factor fills them, the factor that meets
            # the target is the largest of those that result if the first 0, 1, 2... are full.
            filling = Window.partitionBy(d).orderBy(F.try_divide("room", "free"), *DIMENSIONS)
            full = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
            rest = F.sum("free").over(filling.rowsBetween(0, Window.unboundedFollowing))
            fitted = fitted.withColumn("factor", F.try_divide(F.col(f"target_{d}") - full, rest))
            factor = F.max("factor").over(Window.partitionBy(d))
            fitted = fitted.withColumn("free", F.coalesce(F.col("free") * factor, F.lit(0.0))).drop("factor")
        if done % 4 == 0 or done == rounds:
            fitted = saved(fitted, "raked-cells")
            weighed = fitted.withColumn("weight", F.least("free", "room"))
            off = [weighed.groupBy(d).agg(F.abs(F.try_divide(F.sum("weight"), F.first(f"target_{d}")) - 1).alias("off")).select("off") for d in DIMENSIONS]
            worst = off[0].union(off[1]).union(off[2]).agg(F.max("off")).first()[0] or 0.0
            if worst <= tolerance:
                break
    return fitted.withColumn("weight", F.least("free", "room")).drop("free"), worst


def filling_factor(parts: DataFrame, wanted: str, room: str) -> float:
    """The factor by which ``wanted`` must grow to add up to 1, if no part gets above its ``room``."""
    factor = 1.0
    while True:
        full = F.col(wanted) * factor >= F.col(room)
        taken, rest = parts.agg(F.sum(F.when(full, F.col(room)).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col(wanted)))).first()
        # Parts that are full stay so while the factor grows.
        if not rest or (found := (1 - taken) / rest) <= factor * (1 + 1e-9):
            return factor
        factor = found


def within_supply(cells: DataFrame) -> DataFrame:
    """``cells`` with targets that each source, language and topic can meet from its ``room``."""
    for d in DIMENSIONS:
        values = saved(cells.groupBy(d).agg(F.first(f"target_{d}").alias("wanted"), F.sum("room").alias("most")), "mix-supply")
        met = values.select(d, F.least(F.col("wanted") * filling_factor(values, "wanted", "most"), "most").alias(f"target_{d}"))
        cells = cells.drop(f"target_{d}").join(met, d)
    return saved(cells, "mix-targets")


def fit_sample(cells: DataFrame, share: float) -> DataFrame:
    """``cells`` with ``rate``, the part of each that a sample of ``share`` of all tokens keeps."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted, _ = rake(within_supply(cells.withColumn("room", F.col("tokens") / F.lit(max(total, 1) * share))))
    # Where the targets of several dimensions contradict each other, tokens may be left over.
    fitted = saved(fitted, "fitted-cells")
    weight = F.least(F.col("weight") * filling_factor(fitted, "weight", "room"), F.col("room"))
    return fitted.withColumn("rate", F.coalesce(F.least(F.lit(1.0), F.try_divide(weight, "room")), F.lit(1.0)))


def mix_documents(
    documents: DataFrame, topic: Column, exponents: Sequence[float] = (0.7, 0.7, 0.7), share: float = 0.7, seed: int = 7
) -> DataFrame:
    """Every document with tokens, mix_topic, keep_probability and sampled (boolean).

    ``exponents`` temper the present token shares of source, language and topic to targets (the share to
    that power, rescaled: 1 keeps it, 0 makes all values equal).  ``share`` of all tokens is sampled.  A value
    too scarce for its target is kept whole, and the others of its dimension take over the rest.
    The draw is a hash of doc_id, text and ``seed``, so reruns agree and exact repeats share their fate.  NULL is a value of its own in each dimension.
    Texts without words have no tokens and are kept like their cell; a cell without any tokens
    is kept whole.  Columns of
    ``documents`` with these names are replaced.
    """
    return _rated(documents, topic, exponents, share, seed).select(
        *[F.col(f"row.`{c}`") for c in documents.columns if c not in RESULTS], *RESULTS
    )


def sample_documents(documents: DataFrame, topic: Column, **settings) -> DataFrame:
    """The documents that ``mix_documents`` samples, with their columns as they are."""
    return _rated(documents, topic, **settings).where("sampled").select("row.*")


def _rated(
    documents: DataFrame, topic: Column, exponents: Sequence[float] = (0.7, 0.7, 0.7), share: float = 0.7, seed: int = 7
) -> DataFrame:
    """Each document as a struct ``row``, with the columns in RESULTS."""
    names = {d: f"mix_{d}" for d in DIMENSIONS}
    value = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    marked = {names[d]: F.coalesce(value[d].cast("string"), F.lit("\0null")) for d in DIMENSIONS} | {"tokens": tokens}
    cells = saved(
        documents.select(*[c.alias(n) for n, c in marked.items()])
        .groupBy(*[F.col(names[d]).alias(d) for d in DIMENSIONS]).agg(F.sum("tokens").alias("tokens")),
        "token-cells",
    )
    for d, exponent in zip(DIMENSIONS, exponents):
        sizes = cells.groupBy(d).agg(F.pow(F.sum("tokens").cast("double"), F.lit(exponent)).alias("size"))
        total = sizes.agg(F.sum("size")).first()[0] or 1.0
        cells = cells.join(sizes.select(d, (F.col("size") / total).alias(f"target_{d}")), d)
    fitted = fit_sample(saved(cells, "mix-targets"), share)
    rates = saved(fitted.select(*[F.col(d).alias(names[d]) for d in DIMENSIONS], F.col("rate").alias("keep_probability")), "mix-rates")
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (
        documents.select(F.struct("*").alias("row"), draw.alias("draw"), *[c.alias(n) for n, c in marked.items()])
        .join(rates, list(names.values()))
        .withColumn("sampled", F.col("draw") < F.col("keep_probability"))
        .select("row", *RESULTS)
    )
