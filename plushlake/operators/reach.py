"""Distinct visitors of any days and channels, from one stored sketch per day and channel.

A sketch keeps a bounded sample of hashed user ids.  Sketches can be united and intersected, so
a visitor seen on several days or in several channels counts once, and the raw sessions are never
read again.  Their size is bounded however many visitors a day has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log2 of the user ids a sketch keeps: up to 65,536 visitors counts are exact, beyond that
# their standard error is 0.4%.
SKETCH_SIZE = 16
EVERYWHERE = "all"


def daily_visitors(sessions: DataFrame) -> DataFrame:
    """day, channel and visitors (a sketch of the users) from staged sessions with a user and date."""
    known = sessions.where(F.col("user_id").isNotNull() & F.col("session_date").isNotNull())
    return known.groupBy(F.col("session_date").alias("day"), "channel").agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("visitors"))


def _count(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0).cast("long"))


def visitors_between(summaries: DataFrame, first: str, last: str, channels: Sequence[str] | None = None) -> int:
    """Distinct visitors from day ``first`` to ``last``, in some channels or in all."""
    chosen = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    if channels is not None:
        chosen = chosen.where(F.col("channel").isin(list(channels)))
    return chosen.agg(_count(F.theta_union_agg("visitors", SKETCH_SIZE))).first()[0]


def rolling_reach(summaries: DataFrame) -> DataFrame:
    """Visitors of the last 1, 7 and 28 days for each day and channel, and how many of them returned.

    One row per day from the first to the last summary, and channel; ``all`` stands for all channels
    together.  returning_28d: visitors of the 28 days who also came in the 28 days before.
    """
    everywhere = summaries.groupBy("day").agg(F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors"))
    kept = summaries.unionByName(everywhere.withColumn("channel", F.lit(EVERYWHERE)))
    span = kept.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # A few channels by as many days as the shop is old: nothing here grows with the visitors.
    grid = days.join(F.broadcast(kept.select("channel").distinct()))
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))

    def united(longest: int, shortest: int) -> Column:
        frame = Window.partitionBy("channel").orderBy("number").rangeBetween(-longest, -shortest)
        return F.theta_union_agg("visitors", SKETCH_SIZE).over(frame)

    rolled = grid.join(kept, ["day", "channel"], "left").withColumn("number", number).select(
        "day", "channel", "visitors", united(6, 0).alias("week"), united(27, 0).alias("month"), united(55, 28).alias("before")
    )
    return rolled.select(
        "day", "channel", _count(F.col("visitors")).alias("visitors_1d"), _count(F.col("week")).alias("visitors_7d"),
        _count(F.col("month")).alias("visitors_28d"), _count(F.theta_intersection("month", "before")).alias("returning_28d"),
    )
