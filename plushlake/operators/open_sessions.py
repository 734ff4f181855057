"""How many sessions are open at the same moment, by a sweep over their starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushlake.operators.funnel import session_duration
from plushlake.session import checkpoint_dir


def peak_open_sessions(pageviews: DataFrame) -> DataFrame:
    """Most sessions open at one moment, per day, and the earliest such moment.

    A session is open from its first to its last dated pageview, both included, and counts on each
    day that it touches.  Starts and ends are summed up by second first, so what is swept grows with
    the time covered, not with the sessions; each day is swept on its own, from the number of
    sessions open when it begins.
    """
    second = F.expr("INTERVAL 1 SECOND")
    edges = F.array(
        F.struct(F.col("first_seen").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("last_seen") + second).alias("at"), F.lit(-1).alias("change")),
    )
    checkpoint_dir(pageviews.sparkSession)
    changes = session_duration(pageviews).select(F.inline(edges)).groupBy("at").agg(F.sum("change").alias("change")).checkpoint()
    # Every day begins with a moment of its own, also without pageviews.
    covered = changes.agg(F.min(F.to_date("at")).alias("first"), F.max(F.to_date("at")).alias("last")).where("first is not null")
    days = covered.select(F.explode(F.sequence("first", "last")).alias("day"))
    midnights = days.select(F.col("day").cast("timestamp").alias("at"), F.lit(0).cast("long").alias("change"))
    moments = changes.union(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    per_day = moments.groupBy("day").agg(F.sum("change").alias("change"))
    before = per_day.select("day", (F.sum("change").over(Window.orderBy("day")) - F.col("change")).alias("before"))
    open_now = F.col("before") + F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    counted = moments.join(F.broadcast(before), "day").select("day", "at", open_now.alias("sessions"))
    peak = F.max(F.struct("sessions", (-F.unix_timestamp("at")).alias("earlier"), "at")).alias("peak")
    return counted.groupBy("day").agg(peak).where("peak.sessions > 0").select(
        "day", F.col("peak.sessions").alias("peak_sessions"), F.col("peak.at").alias("peak_at")
    )
