"""Near-duplicate vectors: Euclidean p-stable hashing and exact cosine checks.

Unit vectors are projected on random Gaussian directions, shifted and cut into steps; vectors
at a small distance mostly fall into the same steps.  Each table joins several such hashes to
a bucket; only vectors that share a bucket in some table are compared, exactly.

With the given defaults, two vectors at cosine 0.98 share none of the buckets with a chance of
about 2 in 100,000, closer ones far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from plushlake.llm.graph import connected_components, local_components
from plushlake.llm.storage import saved
from plushlake.llm.tiles import by_group, groups, tiled

BLOCK = 1024
PAIRS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class StableHashes:
    """``tables`` buckets of ``hashes`` steps of ``width`` each."""

    tables: int = 36
    hashes: int = 12
    width: float = 1.5
    seed: int = 11

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """A 64-bit bucket for each unit vector and table."""
        random = np.random.default_rng([self.seed, units.shape[1]])
        directions = random.standard_normal((units.shape[1], self.tables * self.hashes))
        steps = np.floor(units @ directions / self.width + random.random(self.tables * self.hashes))
        weights = random.integers(1, 1 << 62, self.tables * self.hashes, dtype=np.int64) * 2 + 1
        return (steps.astype(np.int64) * weights).reshape(len(units), self.tables, self.hashes).sum(axis=2)


def _units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as double-precision unit vectors."""
    rows = np.array(vectors.to_pylist(), np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, least_cosine: float = 0.98, hashes: StableHashes = StableHashes()) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector.

    vectors: vec_id, embedding, label.  Two vectors link if they have the same label, not NULL,
    equal length and at least this cosine.  n_links counts the other vectors linked directly,
    component_id is the smallest vec_id reachable by links, and kept marks that vector.  Vectors
    that are NULL, empty, all zero or hold NULL or non-finite components link with nothing.
    Exactly repeated rows count once.
    """
    rows = vectors.select("vec_id", "label", "embedding").distinct()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Equal vectors are compared once, weighted by their number.
    classes = rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.array(batch.column("embedding").value_lengths())
            for n in np.unique(length):
                part = batch.filter(pa.array(length == n))
                codes = pa.array(list(hashes.buckets(_units(part.column("embedding")))), pa.list_(pa.int64()))
                yield part.append_column("codes", codes)

    known = saved(classes.mapInArrow(hashed, StructType([*classes.schema, StructField("codes", ArrayType(LongType()))])), "hashed-vectors")
    members = known.select("id", "label", F.size("embedding").alias("length"), F.posexplode("codes").alias("table", "code"))
    meet = tiled(members, ["label", "length", "table", "code"], "id", BLOCK)
    tile = ["label", "length", "table", "code", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, tile):
            ids, own, copies = (group[c].to_numpy() for c in ("id", "own", "copies"))
            units = _units(group["embedding"])
            near = units @ units.T >= least_cosine
            if group["low"][0] != group["high"][0]:
                near &= own[:, None] != own[None, :]
            left, right = np.nonzero(np.triu(near, 1))
            if not len(left):
                continue
            # A pair counts in the first table where it meets.
            codes = np.array(group["codes"].to_pylist())[:, : group["table"][0].as_py()]
            links = np.zeros(len(ids), np.int64)
            for i in range(0, len(left), PAIRS_AT_ONCE):
                a, b = left[i : i + PAIRS_AT_ONCE], right[i : i + PAIRS_AT_ONCE]
                new = ~(codes[a] == codes[b]).any(axis=1)
                np.add.at(links, a[new], copies[b[new]])
                np.add.at(links, b[new], copies[a[new]])
            root = local_components(len(ids), left, right)
            linked = np.unique(np.concatenate([left, right]))
            columns = [ids[linked], ids[root[linked]], links[linked]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "links"])

    found = saved(
        by_group(meet.join(known.select("id", "copies", "embedding", "codes"), "id"), tile).mapInArrow(compare, "a long, b long, links long"),
        "vector-links",
    )
    components = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    by_class = known.select(F.col("id").alias("node"), "label", "embedding", "copies").join(
        counts.join(components, "node"), "node", "left"
    ).select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return rows.join(saved(by_class, "vector-classes"), ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
