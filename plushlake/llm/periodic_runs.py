"""Periodic stretches of texts: words that repeat with a fixed period at least three times.

Each text's words are sorted as suffixes.  In a suffix array, suffixes that share exactly d words
lie in two neighbouring blocks.  Where one of them starts d words after the other, the two form a
square (a stretch of d words, twice) that the next word breaks.  Looking only at the smaller block
of each pair, and looking the partner up by its rank, finds every such square without a tree.
Moving a square to the left for as long as it stays one gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plushlake.llm.wordhash import CASED_VALUES, chunks, mix, word_hashes

# Text bytes whose suffixes are sorted together, and suffixes looked up at once; both bound memory.
TEXT_BYTES = 2 << 20
LOOKUPS = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


def prefix_ranks(first: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4... words, until all differ.

    first: a number for each word, equal for equal words of one text only; ends: where the text
    of each word ends.  Two suffixes have equal ranks if those words are equal and all exist.
    """
    order = np.argsort(first, kind="stable")
    changes = np.flatnonzero(np.diff(first[order])) + 1
    starts = np.concatenate([[0], changes])
    rank = np.empty(len(first), np.int64)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, len(first))))
    ranks, width = [rank], 1
    while True:
        size = np.bincount(rank, minlength=len(rank))
        tied = np.flatnonzero(size[rank] > 1)
        if not len(tied):
            return ranks
        # Only suffixes that are still tied are sorted further, by the words that follow.
        after = tied + width
        follows = np.where(after < ends[tied], rank[np.minimum(after, len(rank) - 1)], -1) + 1
        keys = rank[tied] * (len(rank) + 1) + follows
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], rank[tied][order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        begins = np.concatenate([[True], places[1:] != places[:-1]])
        at = np.arange(len(keys))
        within = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(begins, at, 0))
        rank = rank.copy()
        rank[tied[order]] = places + within
        ranks.append(rank)
        width *= 2


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: np.ndarray | None = None) -> np.ndarray:
    """How many words are equal from ``a`` and from ``b`` on, or before them.

    ``backwards`` holds the first word of each text, and turns the comparison round.
    """
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        width, rank = 1 << k, ranks[k]
        if backwards is None:
            x, y = a + length, b + length
            inside = np.maximum(x, y) < len(rank)
        else:
            x, y = a - length - width, b - length - width
            inside = np.minimum(x, y) >= backwards
        equal = np.zeros(len(a), bool)
        equal[inside] = rank[x[inside]] == rank[y[inside]]
        length += equal * width
    return length


def blocks(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place r, the first place of the block before it and the end of the block from it on.

    shared[r]: words that sorted suffix r has in common with the one before.  Suffixes of the two
    blocks have exactly shared[r] words in common; each such pair belongs to one r only.
    """
    n = len(shared)
    least = [shared]
    while (width := 1 << len(least)) <= n:
        least.append(np.minimum(least[-1][: n - width + 1], least[-1][width // 2 :]))
    low, high = np.arange(n), np.arange(n) + 1
    for k in range(len(least) - 1, -1, -1):
        width, table = 1 << k, least[k]
        at = np.maximum(low - width, 0)
        low = np.where((low - width >= 0) & (table[np.minimum(at, len(table) - 1)] > shared), low - width, low)
        fits = high + width <= n
        high = np.where(fits & (table[np.where(fits, high, 0)] >= shared), high + width, high)
    return np.maximum(low - 1, 0), high


def squares(order: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word breaks.

    order: suffixes in sorted order; shared: words in common with the one before.
    """
    place = np.full(int(order.max()) + 1, -1)
    place[order] = np.arange(len(order))
    low, high = blocks(shared)
    at = np.flatnonzero(shared > 0)
    left = at - low[at] <= high[at] - at
    begin, end = np.where(left, low[at], at), np.where(left, at, high[at])
    other, other_end = np.where(left, at, low[at]), np.where(left, high[at], at)
    sizes = end - begin
    starts, periods = [], []
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(LOOKUPS, sizes.sum() + LOOKUPS, LOOKUPS)) + 1
    for part in np.split(np.arange(len(at)), np.unique(cuts[cuts < len(at)])):
        count = sizes[part]
        row = np.repeat(part, count)
        member = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begin[row]
        suffix, period = order[member], shared[at[row]]
        for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            known = (partner >= 0) & (partner < len(place))
            found = np.where(known, place[np.where(known, partner, 0)], -1)
            hit = (found >= other[row]) & (found < other_end[row])
            starts.append(start[hit])
            periods.append(period[hit])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs, sorted.

    words: hashes of the words of several texts; bounds: where each text's words begin, and the end.
    A run has at least ``least`` words and ``repeats`` times its smallest period.
    """
    none = (np.zeros(0, np.int64),) * 4
    if not len(words):
        return none
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ranks = prefix_ranks(mix(words + mix(text.astype(np.uint64))), bounds[text + 1])
    # At a distance of its period p, a run repeats max(least - p, (repeats - 1) * p) words at least.
    repeated = min(max(least - p, (repeats - 1) * p) for p in range(1, least + 1))
    level = int(np.log2(repeated))
    if level >= len(ranks):
        return none
    # Texts in which no so many words recur have no run.
    recurs = np.bincount(ranks[level], minlength=len(words))[ranks[level]] > 1
    open_text = np.bincount(text[recurs], minlength=len(bounds) - 1) > 0
    suffixes = np.flatnonzero(open_text[text])
    if not len(suffixes):
        return none
    order = suffixes[np.argsort(ranks[-1][suffixes], kind="stable")]
    shared = np.concatenate([[0], common_words(ranks, order[:-1], order[1:])])
    start, period = squares(order, shared)
    end = start + 2 * period
    start = start - common_words(ranks, start, start + period, bounds[text[start]])
    # A run also shows with multiples of its period; the smallest one names it.
    by = np.lexsort([period, end, start])
    start, end, period = start[by], end[by], period[by]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    keep = new & (end - start >= np.maximum(least, repeats * period))
    start, end, period = start[keep], end[keep], period[keep]
    by = np.lexsort([period, start])
    start, end, period = start[by], end[by], period[by]
    return text[start], start - bounds[text[start]], end - start, period


def collapse(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The text's words joined by one space, with each run cut to its first period."""
    words = (text or "").encode().split()
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [w for w, k in zip(words, keep) if k]).decode()


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most repeats, by exact comparison; ties: smallest start, then period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def collapse_runs(documents: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """doc_id, runs, strongest and collapsed for every row of ``documents`` (doc_id, text).

    Words are runs of characters other than space and tab to carriage return, numbered from 0.  A
    run is a longest stretch of at least ``least`` words that repeats its smallest period at
    least ``repeats`` times.  runs: start, length and period of each, by start, then period;
    strongest: the one with the most repeats, NULL without runs; collapsed: the text with each run
    cut to its first period.  A text without words, or NULL, has no runs and collapses to an empty
    text.  Repeated rows are judged each by itself; other columns are left out.
    """
    fields = ("start", "length", "period")
    run_type = pa.struct([(f, pa.int64()) for f in fields])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in chunks(batch.column(1), TEXT_BYTES):
                words, bounds = word_hashes(raw, offsets, CASED_VALUES)
                found: list[list[tuple[int, int, int]]] = [[] for _ in offsets[1:]]
                for text, *run in zip(*[x.tolist() for x in find_runs(words, bounds, least, repeats)]):
                    found[text].append(tuple(run))
                part = batch.slice(first, len(found))
                texts = part.column(1).to_pylist()
                columns = [
                    part.column(0),
                    pa.array([[dict(zip(fields, r)) for r in runs] for runs in found], pa.list_(run_type)),
                    pa.array([(best := strongest(runs)) and dict(zip(fields, best)) for runs in found], run_type),
                    pa.array([collapse(*x) for x in zip(texts, found)], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "strongest", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs {RUNS}, strongest struct<start:long,length:long,period:long>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(rows, schema)
