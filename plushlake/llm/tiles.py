"""Comparing all members of a group in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushlake.llm.storage import saved


def tiled(members: DataFrame, keys: Sequence[str], member: str, block: int) -> DataFrame:
    """Deal groups with several members out to tiles, each a pair of blocks of the group.

    Adds low, high (the tile's blocks) and own (the row's).  Every two members meet in exactly
    one tile: members of one block where low = high, others where it isn't.  A block has about
    ``block`` members, so a large group becomes many tasks, none of which holds it whole.
    """
    sizes = saved(members.groupBy(*keys).count().where("count > 1"), "group-sizes")
    blocks = F.ceil(F.col("count") / block)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        members.join(sizes, list(keys)).withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64(member), "blocks")).withColumn("other", other)
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("count", "blocks", "other")
    )


def groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by ``keys``, one table each."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*[batch.column(k).to_pylist() for k in keys], strict=True))
        start = 0
        for i in range(len(rows) + 1):
            if i == len(rows) or rows[i] != last:
                if i > start:
                    held.append(pa.Table.from_batches([batch.slice(start, i - start)]))
                if i < len(rows):
                    if held:
                        yield pa.concat_tables(held)
                    held, start, last = [], i, rows[i]
    if held:
        yield pa.concat_tables(held)


def by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring the rows of each group together, as ``groups`` needs them."""
    return df.repartition(*keys).sortWithinPartitions(*keys)
