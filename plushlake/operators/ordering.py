"""Order-dependent operators that stay balanced when one key holds a large share of rows.

A window partitioned by a session or user sends all of that key's rows to one task; a crawler
session or a shared kiosk account would then make one task as large as a sizeable fraction of
the table.  These helpers instead use aggregates (which combine map-side) or windows over
ranges of the sorted rows, stitched together by one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plushlake.session import checkpoint_dir

def earliest(order: Sequence[Column], values: Sequence[Column], where: Column | None = None) -> Column:
    """Aggregate: struct of ``values`` from the row that is smallest by ``order``.

    Fields are ``k0..kn`` for the order columns followed by the values' own names.  Rows
    where ``where`` is false or NULL are ignored; the result is NULL when none remain.
    """
    fields = [c.alias(f"k{i}") for i, c in enumerate(order)] + list(values)
    s = F.struct(*fields)
    return F.min(s if where is None else F.when(where, s))


def latest(order: Sequence[Column], values: Sequence[Column], where: Column | None = None) -> Column:
    """Aggregate: like :func:`earliest`, from the row that is largest by ``order``."""
    fields = [c.alias(f"k{i}") for i, c in enumerate(order)] + list(values)
    s = F.struct(*fields)
    return F.max(s if where is None else F.when(where, s))


def _in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None) -> DataFrame:
    """Add ``_range``: which of the ranges of similar size, cut by ``order``, a row falls in.

    Rows equal in all of ``order`` share a range.  There are as many ranges as the session has
    shuffle partitions, unless ``ranges`` says otherwise.  The checkpoint keeps them
    as they are if tasks are run again.
    """
    checkpoint_dir(df.sparkSession)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()


def with_previous(
    df: DataFrame, group: Sequence[str], time_col: str, tie_col: str, carry: Sequence[str], ranges: int | None = None
) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row of the group.

    Rows are ordered by ``(time_col, tie_col)`` within ``group``; both must be non-NULL and
    ``(group, time_col, tie_col)`` unique.  The sorted table is cut into ranges, so a large
    group spans several.  A window inside each (group, range) finds most predecessors; only
    the first row of a range may need the last row of the range before.
    """
    g = list(group)
    order, cols = [*g, time_col, tie_col], [time_col, tie_col, *carry]
    ranged = _in_ranges(df, order, ranges)
    here = Window.partitionBy(*g, "_range").orderBy(time_col, tie_col)
    # One row per range, so it is always small enough to be sent whole.
    last = ranged.groupBy("_range").agg(F.max_by(F.struct(*dict.fromkeys([*g, *cols])), F.struct(*order)).alias("_last"))
    carried = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carried"))
    same_group = reduce(and_, [F.col(c).eqNullSafe(F.col("_carried")[c]) for c in g])
    first_here = F.col("_before").isNull() & same_group
    return ranged.withColumn("_before", F.lag(F.struct(*cols)).over(here)).join(F.broadcast(carried), "_range", "left").select(
        *df.columns,
        *[F.when(first_here, F.col("_carried")[c]).otherwise(F.col("_before")[c]).alias(f"prev_{c}") for c in cols],
    )


def with_prefix_max(df: DataFrame, key_col: str, value_col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over rows with a strictly smaller key.

    The table is cut into ranges of the numeric ``key_col``.  A window inside each range gives
    the local maximum, and a running maximum over one row per range carries earlier ones on.
    """
    ranged = _in_ranges(df, [key_col], ranges)
    smaller = Window.partitionBy("_range").orderBy(key_col).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_max"))
    carried = per_range.select("_range", F.max("_max").over(earlier).alias("_carried"))
    # One row per range, so it is always small enough to be sent whole.
    return ranged.join(F.broadcast(carried), "_range", "left").select(
        *df.columns, F.greatest(F.max(value_col).over(smaller), "_carried").alias(out_col)
    )


def with_last_known(df: DataFrame, group: str, order: Sequence[str], value: str, ranges: int | None = None) -> DataFrame:
    """Fill ``value`` where it is NULL: from the latest earlier row of the group that has one.

    Rows are ordered by ``order`` within the non-NULL ``group``.  The sorted table is cut into ranges, so
    a large group spans several; a window looks back inside each range, and one row per range carries
    the last known value of its last group on, across ranges without any.
    """
    ranged = _in_ranges(df, [group, *order], ranges)
    here = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    place = F.struct(group, *order)
    known = F.max_by(F.struct(group, value), F.when(F.col(value).isNotNull(), place))
    tails = ranged.groupBy("_range").agg(F.max(group).alias("_last"), known.alias("_known"))
    so_far = Window.partitionBy("_last").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    own = F.when(F.col("_known")[group] == F.col("_last"), F.col("_known")[value])
    tails = tails.select("_range", F.struct("_last", F.last(own, ignorenulls=True).over(so_far).alias("_value")).alias("_tail"))
    # One row per range, so it is always small enough to be sent whole.
    carried = tails.select("_range", F.lag("_tail").over(Window.orderBy("_range")).alias("_carried"))
    before = F.when(F.col(group) == F.col("_carried._last"), F.col("_carried._value"))
    filled = F.coalesce(F.last(value, ignorenulls=True).over(here), before)
    return ranged.join(F.broadcast(carried), "_range", "left").select(*[filled.alias(c) if c == value else F.col(c) for c in df.columns])
