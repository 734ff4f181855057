"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents are first brought into groups of similar ones: min-hashes of their shingle sets name
bands, and members of a band that prove similar to its smallest set form a group.  Bands where
several groups still meet are settled by a token-group matrix: the union of a group's tokens,
as a bitmap, bounds how many tokens a document can share with any member, and only groups whose
bound reaches the threshold are opened and compared member by member.  Every link is checked on
the exact sets.

Two sets at the lowest similarity share no band with a chance of less than one in ten million,
more similar ones far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushlake.llm.graph import connected_components
from plushlake.llm.storage import saved
from plushlake.llm.tiles import by_group, groups, tiled
from plushlake.llm.wordhash import chunks, mix, shingle_hashes, word_hashes

BANDS, BAND_HASHES = 32, 4
BITS = 1 << 13
BLOCK = 1024
HASHES_AT_ONCE = 4096

FACTORS = np.random.default_rng(3).integers(1, 1 << 62, BANDS * BAND_HASHES, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, raw, offsets in chunks(texts):
        hashes, bounds = shingle_hashes(*word_hashes(raw, offsets), width)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """A key for each band of min-hashes of a set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(tokens), HASHES_AT_ONCE):
        np.minimum(least, (tokens[i : i + HASHES_AT_ONCE, None] * FACTORS).min(axis=0), out=least)
    rows = least.reshape(BANDS, BAND_HASHES) * FACTORS[:BAND_HASHES]
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the Jaccard similarity, in whole numbers."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def group_links(group: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links that join different groups in a band's tile, found by its token-group matrix.

    group: set_id, n, tokens, bits, component (the set's group so far), own, low, high (the
    tile's blocks).  A set's bits outside a union of bits are tokens that no member has, so they
    bound the shared ones from above.  One link joins two groups, so an opened group is left at
    the first, and groups that are joined already stay closed.
    """
    ids, size, own = (group[c].to_pylist() for c in ("set_id", "n", "own"))
    size = np.array(size)
    tokens = [np.frombuffer(t, np.uint64) for t in group["tokens"].to_pylist()]
    bits = np.stack([np.frombuffer(b, np.uint64) for b in group["bits"].to_pylist()])
    component = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
    order = np.argsort(component, kind="stable")
    starts = np.flatnonzero(np.diff(component[order], prepend=-1))
    unions = np.bitwise_or.reduceat(bits[order], starts)
    joined = np.arange(len(starts))
    one_block = group["low"][0] == group["high"][0]
    links = []
    for g, (union, inside) in enumerate(zip(unions, np.split(order, starts[1:]))):
        bound = size - np.bitwise_count(bits & ~union).sum(axis=1)
        # Each pair of groups is looked at from the side of the later one.
        for q in np.flatnonzero((component > g) & (100 * bound >= percent * size)):
            if joined[component[q]] == joined[g]:
                continue
            shared = np.minimum(
                size[q] - np.bitwise_count(bits[q] & ~bits[inside]).sum(axis=1),
                size[inside] - np.bitwise_count(bits[inside] & ~bits[q]).sum(axis=1),
            )
            for m in inside[100 * shared >= percent * (size[q] + size[inside] - shared)]:
                if (one_block or own[m] != own[q]) and similar(tokens[q], tokens[m], percent):
                    links.append((ids[q], ids[m]))
                    joined[joined == joined[component[q]]] = joined[g]
                    break
    return links


def _checked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that are similar, by their exact sets."""
    tokens = [sets.select(F.col("set_id").alias(c), F.col("tokens").alias(f"{c}_tokens")) for c in "ab"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(f"{c}_tokens").to_pylist() for c in "ab")
            fits = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))

    return saved(pairs.join(tokens[0], "a").join(tokens[1], "b").mapInArrow(check, "a long, b long"), "similar-sets")


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and text_hash for every row of ``documents``, and stands (boolean).

    documents: doc_id, text.  A text's set holds the distinct runs of ``width`` words, A-Z
    lower-cased; a shorter text is one run, and a text without words (or NULL) has an empty set
    and links with nothing.  Texts link when their sets' intersection is at least ``percent``
    hundredths of their union.  component_id is the smallest doc_id reachable by links, itself
    included; repeated rows each stay.  stands marks the text that stands for its group, and texts
    that link with nothing; copies of it under the same doc_id are marked too.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, bands = [], [], []
            for tokens in shingle_sets(batch.column(2), width):
                ids.append(int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]))
                sizes.append(len(tokens))
                bands.append(band_keys(tokens) if len(tokens) else [])
            columns = [batch.column(0), batch.column(1), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "set_id", "n", "bands"])

    text_hash = F.xxhash64("text").alias("text_hash")
    profiles = saved(
        documents.select("doc_id", text_hash, "text").mapInArrow(profile, "doc_id long, text_hash long, set_id long, n long, bands array<long>"),
        "shingle-profiles",
    )
    # Equal sets are one from here on, read from the text of their smallest document.
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    kinds = profiles.where("n > 0 and doc_id is not null").groupBy("set_id").agg(first, F.any_value("bands").alias("bands"))
    kinds = saved(kinds.select("set_id", "first.*", "bands"), "shingle-sets")
    members = kinds.select("set_id", F.explode("bands").alias("band"))
    leaders = saved(members.groupBy("band").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader < last"), "band-leaders")
    shared = saved(members.join(leaders.drop("last"), "band"), "shared-bands")

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), width))
            bits = np.zeros((len(sets), BITS), bool)
            for row, tokens in zip(bits, sets):
                row[tokens % np.uint64(BITS)] = True
            packed = [b.tobytes() for b in np.packbits(bits, axis=1)]
            columns = [batch.column(0), pa.array([len(s) for s in sets]), pa.array([s.tobytes() for s in sets]), pa.array(packed)]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "tokens", "bits"])

    wanted = kinds.drop("bands").join(shared.select("set_id").distinct(), "set_id", "left_semi")
    sets = saved(
        documents.select("doc_id", text_hash, "text").join(wanted, ["doc_id", "text_hash"]).select("set_id", "text")
        .mapInArrow(tokenised, "set_id long, n long, tokens binary, bits binary"),
        "token-sets",
    )
    stars = shared.where("set_id != leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = _checked(stars, sets, percent)
    grouped = connected_components(links)

    component = F.coalesce("component", "set_id")
    placed = saved(shared.join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left").select("band", "set_id", component.alias("component")), "placed-sets")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    open_bands = tiled(placed.join(saved(mixed, "mixed-bands"), "band"), ["band"], "set_id", BLOCK)
    tile = ["band", "low", "high"]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, tile):
            if links := group_links(group, percent):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    more = saved(by_group(open_bands.join(sets, "set_id"), tile).mapInArrow(opened, "a long, b long"), "opened-groups")
    if not more.isEmpty():
        grouped = connected_components(links.union(more))

    joined = kinds.select("set_id", "doc_id", "text_hash").join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", component)
    joined = saved(joined.select("set_id", "doc_id", "text_hash", "component"), "set-components")
    smallest = saved(joined.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("least")), "component-documents")
    by_set = saved(joined.join(smallest, "component").select("set_id", "least"), "set-documents")
    own = F.when(F.col("n") > 0, F.col("set_id"))
    return profiles.withColumn("set_id", own).join(by_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("least.doc_id", "doc_id")).alias("component_id"),
        "text_hash",
        F.coalesce(F.struct("doc_id", "text_hash") == F.col("least"), F.lit(True)).alias("stands"),
    )


def one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of linked ones, the one with the smallest doc_id stays.

    Of several equal texts under one doc_id, one row stays; different texts under one doc_id are
    documents of their own.  Rows without a doc_id all stay.
    """
    found = similar_documents(documents, width, percent)
    key = ["doc_id", "text_hash"]
    kept = saved(found.where("stands and doc_id is not null").select(key).distinct(), "kept-documents")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    stay = rows.join(kept, key, "left_semi").dropDuplicates(key).select("row.*")
    return stay.union(documents.where("doc_id is null"))
