"""Scoring texts with a word bigram model smoothed by deleted interpolation.

The probability of a word after another mixes maximum-likelihood estimates of both orders and
a uniform one.  The mixture weights depend on how often the context was seen, and are learned
by expectation-maximisation on the counts of held-out documents.

Every word and every pair of words of the corpus has its own count.  Texts are packed into
blocks; a block asks once for each of its distinct words and pairs, however often they occur,
so a common pair makes one entry per block and no task grows with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plushlake.llm.storage import saved
from plushlake.llm.tiles import groups
from plushlake.llm.wordhash import FIRST, chunks, mix, word_hashes

END = np.uint64(1)  # the token that ends every document, and the context of its first word
PAIR = np.uint64(1 << 63)  # set in the keys of pairs, not in those of words
LEARNED, HELD_OUT, UNSEEN = range(3)  # what a document is to the model
SMOOTH = 0.1
BLOCK_BYTES = 2 << 20  # texts packed together
TEXT_BYTES = BLOCK_BYTES // 8  # texts that a task is given at once to pack
HASHED_BYTES = 1 << 18  # texts hashed at once, which takes some thirty times their memory
BUCKET_TOKENS = 1 << 18  # tokens whose words and pairs are counted together, and that one task scores
ORDERS = 64  # frequencies of contexts, by powers of two; the first is for those never seen


def by_bytes(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then the next ones and so on, so that small numbers compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_bytes(data: bytes, kind: str) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(parts.T).view(kind).ravel()


def token_hashes(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, tokens, where each text's tokens begin), each text followed by END."""
    for first, raw, offsets in chunks(texts, size):
        cuts = np.unique([*np.searchsorted(offsets, np.arange(0, len(raw), HASHED_BYTES)), 0, len(offsets) - 1])
        parts = [word_hashes(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in zip(cuts, cuts[1:])]
        words = np.concatenate([w for w, _ in parts])
        bounds = np.append(0, np.cumsum(np.concatenate([np.diff(b) for _, b in parts])))
        ends = bounds[1:] + np.arange(len(bounds) - 1)
        tokens = np.full(len(words) + len(ends), END)
        inner = np.ones(len(tokens), bool)
        inner[ends] = False
        tokens[inner] = words & ~PAIR
        yield first, tokens, np.append(0, ends + 1)


def by_part(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(part, rows of that part), as many as come with up to ``size`` bytes together."""
    held: dict[int, list[pa.RecordBatch]] = {part: [] for part in (LEARNED, HELD_OUT, UNSEEN)}
    for batch in batches:
        for part, rows in held.items():
            own = batch.filter(pc.equal(batch.column(2), part))
            if not own.num_rows:
                continue
            if rows and sum(r.column(1).nbytes for r in [*rows, own]) > size:
                yield part, pa.concat_batches(rows)
                rows.clear()
            rows.append(own)
    yield from ((part, pa.concat_batches(rows)) for part, rows in held.items() if rows)


def pack_texts(texts: DataFrame) -> DataFrame:
    """Blocks of texts from rows of (doc_id, text, part), each with documents of one part.

    words holds the block's distinct word hashes, tokens the place of each token among them.
    """
    block_bytes = BLOCK_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in by_part(batches, block_bytes):
            for first, tokens, bounds in token_hashes(own.column(1), block_bytes):
                words, place, times = np.unique(tokens, return_inverse=True, return_counts=True)
                # Frequent words come first, so that most places are small numbers.
                order = np.argsort(-times, kind="stable")
                words, place = words[order], np.argsort(order)[place]
                rows = pa.array([0, len(bounds) - 1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()), pa.array([len(tokens)], pa.int64()),
                        pa.ListArray.from_arrays(rows, own.column(0).slice(first, len(bounds) - 1)),
                        pa.ListArray.from_arrays(rows, pa.array(np.diff(bounds), pa.int64())),
                        pa.array([words.tobytes()], pa.binary()),
                        pa.array([by_bytes(place.astype("<u4"))], pa.binary()),
                    ],
                    ["part", "size", "doc_ids", "lengths", "words", "tokens"],
                )

    schema = "part int, size long, doc_ids array<long>, lengths array<long>, words binary, tokens binary"
    return texts.select("doc_id", "text", "part").mapInArrow(pack, schema).withColumn("block", F.monotonically_increasing_id())


@dataclass(frozen=True)
class Entries:
    """The distinct words and pairs of a block, in the order of their buckets."""

    keys: np.ndarray
    times: np.ndarray
    bounds: np.ndarray  # where each bucket begins
    word: np.ndarray  # for each token, the entry of its word, of the word before, and of both
    context: np.ndarray
    pair: np.ndarray


def entries(block: dict, buckets: int) -> Entries:
    words = np.frombuffer(block["words"], np.uint64)
    word = from_bytes(block["tokens"], "<u4").astype(np.int64)
    context = np.append(np.flatnonzero(words == END), word[:-1])
    pairs, pair, times = np.unique(context * len(words) + word, return_inverse=True, return_counts=True)
    before, after = np.divmod(pairs, len(words))
    keys = np.concatenate([words, mix(words[before] * FIRST + words[after]) | PAIR])
    times = np.concatenate([np.bincount(word, minlength=len(words)), times])
    bucket = keys % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    return Entries(keys[order], times[order], bounds, place[word], place[context], place[pair + len(words)])


def count_entries(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket, how often its words and pairs occur in the whole corpus.

    seen counts all training documents; learned leaves out those held out, and is there for their
    blocks only.  distinct is the number of different words seen in the bucket, given once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                [block] = batch.slice(i, 1).to_pylist()
                own = entries(block, buckets)
                used = np.flatnonzero(np.diff(own.bounds))
                cuts = [slice(own.bounds[b], own.bounds[b + 1]) for b in used]
                times = own.times.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used, pa.int64()), pa.array([block["block"]] * len(used), pa.int64()), pa.array([block["part"]] * len(used), pa.int32()),
                        pa.array([own.keys[c].tobytes() for c in cuts], pa.binary()), pa.array([by_bytes(times[c]) for c in cuts], pa.binary()),
                    ],
                    ["bucket", "block", "part", "keys", "times"],
                )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["bucket"]):
            keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["keys"]]
            bounds = np.cumsum([0, *map(len, keys)])
            part = np.repeat(group["part"].to_numpy(), np.diff(bounds))
            found, place = np.unique(np.concatenate(keys), return_inverse=True)
            times = np.concatenate([from_bytes(x.as_buffer(), "<u4") for x in group["times"]])
            learned, held_out = (np.bincount(place, np.where(part == p, times, 0), len(found)).astype(np.int64) for p in (LEARNED, HELD_OUT))
            seen = learned + held_out
            distinct = np.zeros(len(keys), np.int64)
            distinct[0] = np.count_nonzero(seen[found < PAIR])
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                own = group.slice(i, 1).combine_chunks().to_batches()[0]
                held = own["part"][0].as_py() == HELD_OUT
                counts = [pa.array([by_bytes(x[place[a:b]]) if there else None], pa.binary()) for x, there in ((learned, held), (seen, True))]
                yield pa.RecordBatch.from_arrays(
                    [own["block"], own["part"], own["bucket"], *counts, pa.array(distinct[i : i + 1])],
                    ["block", "part", "bucket", "learned", "seen", "distinct"],
                )

    dealt = blocks.select("block", "part", "words", "tokens").mapInArrow(deal, "bucket long, block long, part int, keys binary, times binary")
    return dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(total, "block long, part int, bucket long, learned binary, seen binary, distinct long")


def with_counts(blocks: DataFrame, counts: DataFrame, column: str, tasks: int) -> DataFrame:
    """Blocks with ``column`` of their entries' counts, in the order of the buckets."""
    blocks, counts = (df.repartition(tasks, "block") for df in (blocks, counts.select("block", "bucket", column)))
    own = counts.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", F.col(column).alias("counts")))).alias("found"))
    # The counts are far larger than their files, so they must not be broadcast for their size on disk.
    return blocks.hint("merge").join(own, "block").withColumn("found", F.col("found.counts"))


def estimates(own: Entries, found: list[bytes], tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token its count, its chance after its context and overall, and the context's order."""
    counts = np.concatenate([from_bytes(x, "<i8") for x in found])
    word, context = counts[own.word], counts[own.context]
    return word, counts[own.pair] / np.maximum(context, 1), word / max(tokens, 1), np.frexp(context)[1]


def rounded(chance: np.ndarray) -> np.ndarray:
    """Quarter powers of two, 1 for no chance at all."""
    return np.where(chance > 0, np.rint(4 * np.log2(np.where(chance > 0, chance, 1))), 1).astype(np.int64)


def learn_mixture(order: np.ndarray, after: np.ndarray, overall: np.ndarray, weight: np.ndarray, flat: float, steps: int = 40) -> np.ndarray:
    """Weights of the three estimates by order of the context, from ``weight`` held-out tokens with
    the ``rounded`` chances ``after`` their context and ``overall``."""
    parts = np.stack([*(np.where(x > 0, 0, 2.0 ** (x / 4)) for x in (after, overall)), np.full(len(order), flat)])
    # One token of each estimate keeps weights positive, but nothing is known after an unseen context.
    one = np.ones((3, ORDERS))
    one[0, 0] = 0
    mixture = one / one.sum(axis=0)
    for _ in range(steps):
        share = mixture[:, order] * parts
        share *= weight / share.sum(axis=0)
        total = np.stack([np.bincount(order, s, ORDERS) for s in share]) + one
        mixture = total / total.sum(axis=0)
    return mixture


def score_texts(documents: DataFrame, is_training: Column, is_fold: Column) -> DataFrame:
    """doc_id, is_training, n_tokens, n_known, train_tokens, base_score and score of every row.

    documents: doc_id, text.  The model learns from rows where ``is_training`` holds; those where
    ``is_fold`` holds too are the held-out part that sets the mixture weights.  Tokens are words
    with A-Z lower-cased and one end per document; NULL counts as an empty text.  score is the
    model's log10 probability of the whole text, base_score that of single words smoothed by
    adding SMOOTH to every count, and n_known the number of tokens seen in training.  Words and
    pairs are told apart by 63-bit hashes.
    """
    part = F.when(is_training & is_fold, HELD_OUT).when(is_training, LEARNED).otherwise(UNSEEN)
    blocks = saved(pack_texts(documents.select("doc_id", "text", part.alias("part"))), "text-blocks", batch_bytes=TEXT_BYTES)
    sizes = {row["part"]: row["size"] for row in blocks.groupBy("part").agg(F.sum("size").alias("size")).collect()}
    buckets = max(1, -(-sum(sizes.values()) // BUCKET_TOKENS))
    counts = saved(count_entries(blocks, buckets), "word-and-pair-counts", batch_bytes=2 * BLOCK_BYTES)
    distinct = counts.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    learned = sizes.get(LEARNED, 0)
    tokens = learned + sizes.get(HELD_OUT, 0)
    flat = 1 / (distinct + 1)

    def held_out_chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                [block] = batch.slice(i, 1).to_pylist()
                _, after, overall, order = estimates(entries(block, buckets), block["found"], learned)
                cells, times = np.unique(np.stack([order, rounded(after), rounded(overall)]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in cells), pa.array(times)], ["order", "after", "overall", "times"])

    held_out = with_counts(*(df.where(F.col("part") == HELD_OUT) for df in (blocks, counts)), "learned", buckets)
    cells = held_out.select("words", "tokens", "found").mapInArrow(held_out_chances, "order long, after long, overall long, times long")
    # At most a few rows for each pair of powers of two.
    cells = cells.groupBy("order", "after", "overall").agg(F.sum("times").alias("times")).toArrow()
    mixture = learn_mixture(*(cells[c].to_numpy() for c in ("order", "after", "overall", "times")), flat)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                [block] = batch.slice(i, 1).to_pylist()
                word, after, overall, order = estimates(entries(block, buckets), block["found"], tokens)
                high, low, rest = mixture[:, order]
                base = np.log10((word + SMOOTH) / (tokens + SMOOTH * (distinct + 1)))
                starts = np.cumsum([0, *block["lengths"][:-1]])
                totals = [np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), base, np.log10(high * after + low * overall + rest * flat))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array([block["part"] != UNSEEN] * len(starts)), pa.array(block["lengths"], pa.int64()), *map(pa.array, totals)],
                    ["doc_id", "is_training", "n_tokens", "n_known", "base_score", "score"],
                )

    counted = with_counts(blocks, counts, "seen", buckets).select("part", "doc_ids", "lengths", "words", "tokens", "found")
    scored = counted.mapInArrow(score, "doc_id long, is_training boolean, n_tokens long, n_known long, base_score double, score double")
    scores = saved(scored, "text-scores", batch_bytes=2 * BLOCK_BYTES)
    return scores.select("doc_id", "is_training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
