"""Multi-touch attribution by removal effect in a Markov chain of channel paths.

A user's path is the channels of their sessions in time order, up to and including the
first session that led to an order; it ends in ``conversion`` if there was one, else in
``null``.  Transition counts between states are aggregated on the cluster; the chain has one
state per channel plus three, so its removal effects are solved on the driver from a matrix
whose size is bounded by the number of channels, not by the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plushlake.operators.joins import spread_join
from plushlake.operators.ordering import earliest, latest, with_previous
from plushlake.session import checkpoint_dir

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def _visits(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user's session with its time, channel and whether it led to an order."""
    dated = (
        sessions.where(
            F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & F.col("website_session_id").isNotNull()
        )
        .groupBy("user_id", "website_session_id")
        .agg(earliest([F.col("created_at")], [F.col("channel")]).alias("s"))
        .select("user_id", "website_session_id", F.col("s.k0").alias("created_at"), F.col("s.channel").alias("channel"))
    )
    ordered_sessions = (
        orders.where(F.col("website_session_id").isNotNull()).select("website_session_id").distinct()
        .withColumn("ordered", F.lit(True))
    )
    return dated.join(ordered_sessions, "website_session_id", "left")


def channel_paths(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Users' sessions up to the first that led to an order, whose time and id are in ``conv``."""
    visits = _visits(sessions, orders)
    place = F.struct("created_at", "website_session_id")
    conversions = visits.where("ordered").groupBy("user_id").agg(F.min(place).alias("conv"))
    path = spread_join(visits, conversions, "user_id", "website_session_id", "left")
    return path.where(F.col("conv").isNull() | (place <= F.col("conv")))


def channel_transitions(path: DataFrame) -> DataFrame:
    """Counts of (from_state, to_state) transitions over all users' paths."""
    steps = with_previous(path, ["user_id"], "created_at", "website_session_id", ["channel"])
    inner = steps.where(F.col("prev_website_session_id").isNotNull()).select(
        F.col("prev_channel").alias("from_state"), F.col("channel").alias("to_state")
    )
    ends = path.groupBy("user_id").agg(
        earliest([F.col("created_at"), F.col("website_session_id")], [F.col("channel")]).alias("first"),
        latest([F.col("created_at"), F.col("website_session_id")], [F.col("channel")]).alias("last"),
        F.max(F.col("conv").isNotNull()).alias("converted"),
    )
    starts = ends.select(F.lit(START).alias("from_state"), F.col("first.channel").alias("to_state"))
    finishes = ends.select(
        F.col("last.channel").alias("from_state"),
        F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("to_state"),
    )
    return (
        inner.unionByName(starts)
        .unionByName(finishes)
        .groupBy("from_state", "to_state")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def _conversion_probability(states: list[str], counts: dict[tuple[str, str], int], removed: str | None) -> float:
    transient = [s for s in states if s not in (CONVERSION, NULL) and s != removed]
    index = {s: i for i, s in enumerate(transient)}
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros(len(transient))
    totals: dict[str, int] = {}
    for (a, _), n in counts.items():
        totals[a] = totals.get(a, 0) + n
    for (a, b), n in counts.items():
        if a not in index:
            continue
        p = n / totals[a]
        if b == CONVERSION:
            r[index[a]] += p
        elif b in index:
            q[index[a], index[b]] += p
        # Transitions into the removed channel or to null absorb without converting.
    absorbed = np.linalg.solve(np.eye(len(transient)) - q, r)
    return float(absorbed[index[START]])


ATTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("removal_effect", T.DoubleType()),
        T.StructField("attributed_conversions", T.DoubleType()),
        T.StructField("attributed_revenue", T.DoubleType()),
        T.StructField("share", T.DoubleType()),
    ]
)


def markov_channel_attribution(spark: SparkSession, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Removal effect of each channel, and conversions and revenue credited in proportion.

    Conversions are converting paths; revenue is that of the orders placed in the converting
    sessions.
    """
    checkpoint_dir(spark)
    path = channel_paths(sessions, orders).checkpoint()
    # The channel rule has a fixed set of labels, so this is one row per pair of them.
    rows = channel_transitions(path).collect()
    counts = {(r["from_state"], r["to_state"]): r["transitions"] for r in rows}
    channels = sorted({s for pair in counts for s in pair} - {START, CONVERSION, NULL})
    conversions = sum(n for (_, b), n in counts.items() if b == CONVERSION)
    converting = path.where("website_session_id = conv.website_session_id").select("website_session_id").distinct()
    revenue = orders.join(converting, "website_session_id").agg(F.sum("gross_revenue")).first()[0] or 0.0
    states = [START, *channels, CONVERSION, NULL]
    if conversions == 0:
        return spark.createDataFrame([(c, 0.0, 0.0, 0.0, 0.0) for c in channels], ATTRIBUTION_SCHEMA)
    base = _conversion_probability(states, counts, None)
    effects = {c: (1.0 - _conversion_probability(states, counts, c) / base) if base > 0 else 0.0 for c in channels}
    total = sum(effects.values())
    out = []
    for c in channels:
        share = effects[c] / total if total > 0 else 0.0
        out.append((c, effects[c], share * conversions, share * revenue, share))
    return spark.createDataFrame(out, ATTRIBUTION_SCHEMA)
