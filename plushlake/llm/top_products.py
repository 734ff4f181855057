"""Exact top-k search by inner product, in tiles of queries and shards.

Queries and candidates are packed into blocks.  Every shard of candidates meets every block of
queries in one matrix product, each query keeps the best few of the tile, and the short lists
are merged in two levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plushlake.llm.storage import saved

QUERY_BLOCK = 1024
SHARD_ROWS = 4096
MERGE_LISTS = 64
# Sums of products below this are exact in double precision.
EXACT = 2.0**53
TOO_LOW = -(2**63)  # stands for all scores below the 64-bit ones


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of (length, ids, components) from rows of (vec_id, components); components are whole doubles."""
    for batch in batches:
        for i in range(0, batch.num_rows, SHARD_ROWS):
            part = batch.slice(i, SHARD_ROWS)
            length = np.array(part.column(1).value_lengths())
            for n in np.unique(length):
                own = part.filter(pa.array(length == n))
                ids = own.column(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes()
                parts = np.array(own.column(1).flatten()).astype("<f8").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(n)], pa.int32()), pa.array([ids], pa.binary()), pa.array([parts], pa.binary())],
                    ["length", "ids", "parts"],
                )


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers.

    In double precision where that is exact.  Vectors too large for it are multiplied as Python's
    unbounded integers, and only then all scores are such integers.
    """
    widest = [np.abs(x).max(axis=1, initial=0) for x in (queries, rows)]
    bound = EXACT / max(1, queries.shape[1])
    # A vector is small if it is exact with every small vector of the other side.
    small = [w < np.sqrt(bound) for w in widest]
    if widest[0].max(initial=0) * widest[1].max(initial=0) < bound:
        small = [np.ones(len(w), bool) for w in widest]
    scores = (np.where(small[0][:, None], queries, 0) @ np.where(small[1][:, None], rows, 0).T).astype(np.int64)
    if small[0].all() and small[1].all():
        return scores
    scores = scores.astype(object)

    def whole(vectors: np.ndarray) -> np.ndarray:
        return np.array([[int(x) for x in v] for v in vectors.tolist()], object).reshape(vectors.shape)

    left, right = whole(queries), whole(rows)
    scores[~small[0]] = left[~small[0]] @ right.T
    scores[:, ~small[1]] = left @ right[~small[1]].T
    return scores


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best candidates of every query.

    vectors: vec_id, embedding.  Components x count as floor(scale * x); the score is their
    inner product, ties go to the smaller vec_id.  Candidates are all vectors but the query's
    own vec_id, of the same length; empty vectors score 0 with each other.  Vectors that are NULL or
    hold NULL or non-finite components take no part; exactly repeated rows count once.  A score
    among the best that exceeds 64 bits is an error.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # From 2^53 on doubles are whole already, and floor's result could exceed 64 bits.
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x))
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < float("inf")))
    rows = saved(
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fits)
        .select("vec_id", whole.alias("parts"), is_query.alias("is_query")).distinct(),
        "scaled-vectors",
    )
    queries = rows.where("is_query")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    packed = "length int, ids binary, parts binary"
    query_blocks = saved(
        queries.repartition(blocks, "vec_id").select("vec_id", "parts").mapInArrow(_packed, packed)
        .withColumn("block", F.monotonically_increasing_id()),
        "query-blocks",
    )
    numbers = query_blocks.groupBy("length").agg(F.collect_list("block").alias("blocks"))
    shards = rows.select("vec_id", "parts").mapInArrow(_packed, packed)
    tiles = shards.join(numbers, "length").withColumn("block", F.explode("blocks")).drop("blocks", "length").join(
        query_blocks.select("block", "length", F.col("ids").alias("query_ids"), F.col("parts").alias("query_parts")), "block"
    )

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                ids, query_ids = (np.frombuffer(tile[c], "<i8") for c in ("ids", "query_ids"))
                parts, query_parts = (np.frombuffer(tile[c], "<f8").reshape(n, tile["length"]) for c, n in (("parts", len(ids)), ("query_parts", len(query_ids))))
                order = np.argsort(ids, kind="stable")
                ids, parts = ids[order], parts[order]
                scores = _products(query_parts, parts)
                lowest = TOO_LOW if scores.dtype != object else -np.inf
                scores[query_ids[:, None] == ids[None, :]] = lowest
                n = min(k, len(ids))
                # The n-th best score of each query; all that reach it, ties included, go on.
                bar = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n]
                query, row = np.nonzero((scores >= bar[:, None]) & (scores > lowest))
                found = scores[query, row]
                order = np.lexsort((ids[row], np.unique(-found, return_inverse=True)[1], query))
                query, row, found = query[order], row[order], found[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                top = place < k
                # Other tiles may have better ones than a score that is too low.
                columns = [query_ids[query[top]], ids[row[top]], np.maximum(found[top], TOO_LOW)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    lists = tiles.select("ids", "parts", "length", "query_ids", "query_parts").mapInArrow(best, "query_id long, vec_id long, score long")
    ranking = F.row_number().over(Window.partitionBy("query_id", "list").orderBy(F.desc("score"), "vec_id"))
    some = lists.distinct().withColumn("list", F.pmod(F.xxhash64("vec_id"), F.lit(MERGE_LISTS)))
    some = some.withColumn("rank", ranking).where(F.col("rank") <= k)
    final = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    fitting = F.when(F.col("score") > TOO_LOW, F.col("score")).otherwise(F.raise_error(F.lit("A score is below the 64-bit range")).cast("long"))
    return some.withColumn("rank", final).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", fitting.alias("score"))
