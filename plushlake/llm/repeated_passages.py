"""Removing passages that occur earlier in the corpus, found with Aho-Corasick automata.

Of every window of so many words, one short phrase is chosen by its hash, so equal windows
choose the same phrase.  Phrases chosen more than once confirm where passages may recur.  Texts are
then streamed, a few at a time, through automata compiled from the recurring phrases among them, which
locate every occurrence.  Only windows around these are compared across the corpus, first in spans of
those that choose the same phrase, then, where different spans choose one phrase, one by one: all but
the first of equal ones are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plushlake.llm.storage import saved
from plushlake.llm.wordhash import BASE, CASED_VALUES, FIRST, chunks, mix, word_hashes

PHRASE = 7
# Text bytes streamed together, and phrases in one automaton; both bound memory.
TEXT_BYTES = 2 << 20
SHARD = 30_000

LAST = np.iinfo(np.int64).max


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest (or largest) of each ``width`` successive values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:])


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` successive words, put together from runs of 1, 2, 4... words."""
    run, size, total, covered = words, 1, words[:0], 0
    while size <= width:
        if width & size:
            rest = run[covered:]
            total = mix(total[: len(rest)] * FIRST + rest[: len(total)]) if covered else run
            covered += size
        run, size = mix(run[:-size] * FIRST + run[size:]), 2 * size
    return total


class Windows:
    """Hashes of the windows of several texts, and of the phrase that each window chooses."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, window: int):
        words, bounds = word_hashes(raw, offsets, CASED_VALUES)
        self.words, self.bounds, self.window = words, bounds, window
        self.choices = window - PHRASE + 1
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        # One phrase and one window begins at each word; those that leave their text don't count.
        self.inside = np.arange(len(words)) + window <= bounds[self.text + 1]
        self.phrases = np.zeros(0, np.uint64)
        if self.inside.any():
            self.phrases = run_hashes(words, PHRASE)
            self.least = sliding(self.phrases, self.choices, np.minimum)

    def chosen(self) -> np.ndarray:
        """Where the chosen phrases begin."""
        if not len(self.phrases):
            return np.zeros(0, np.int64)
        least = np.where(self.inside[: len(self.least)], self.least, np.uint64(0))
        room = np.zeros(self.choices - 1, np.uint64)
        return np.flatnonzero(self.phrases == sliding(np.concatenate([room, least, room]), self.choices, np.maximum))

    def around(self, located: np.ndarray) -> np.ndarray:
        """Where the windows begin that choose one of the located phrases (by their first words)."""
        there = np.full(len(self.phrases), np.iinfo(np.uint64).max)
        there[located] = self.phrases[located]
        return np.flatnonzero((sliding(there, self.choices, np.minimum) == self.least) & self.inside[: len(self.least)])

    def spans(self, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Successive windows that choose the same phrase: first place in ``begins`` and hash of each
        such span, and the hashes of all windows.
        """
        hashes = run_hashes(self.words, self.window)[begins]
        least, text = self.least[begins], self.text[begins]
        goes_on = (np.diff(begins) == 1) & (least[1:] == least[:-1]) & (text[1:] == text[:-1])
        first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
        within = np.arange(len(begins)) - np.repeat(first, np.diff(np.append(first, len(begins))))
        return first, mix(np.add.reduceat(mix(hashes + within.astype(np.uint64) * BASE), first)), hashes


def locate(texts: list[list[bytes]], phrases: list[bytes]) -> np.ndarray:
    """The first word, counted over all texts, of every occurrence of the phrases."""
    # Latin-1 turns each byte into one character.  Blanks on both sides keep matches on whole words.
    stream = b"\n".join(b" %b " % b" ".join(words) for words in texts).decode("latin-1")
    lengths = np.array([len(w) + 1 for words in texts for w in words])
    gaps = np.repeat(2 * np.arange(len(texts)), [len(words) for words in texts])
    begins = np.cumsum(lengths) - lengths + gaps
    found = []
    for i in range(0, len(phrases), SHARD):
        automaton = ahocorasick.Automaton()
        for phrase in phrases[i : i + SHARD]:
            automaton.add_word(f" {phrase.decode('latin-1')} ", len(phrase) + 1)
        automaton.make_automaton()
        found.append(np.fromiter((end - length for end, length in automaton.iter(stream)), np.int64))
    return np.searchsorted(begins, np.concatenate(found)) if found else np.zeros(0, np.int64)


def _keys() -> tuple[Column, Column]:
    """What tells documents apart, in their order: doc_id (NULL last), then a hash of the text."""
    return F.coalesce("doc_id", F.lit(LAST)).alias("number"), F.hash("text").alias("version")


def chosen_phrases(documents: DataFrame, window: int) -> DataFrame:
    """number, version and phrase (its hash) for every chosen phrase of every text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in chunks(batch.column(2), TEXT_BYTES):
                windows = Windows(raw, offsets, window)
                begins = windows.chosen()
                at = pa.array(first + windows.text[begins])
                columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(windows.phrases[begins].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["number", "version", "phrase"])

    return documents.select(*_keys(), "text").mapInArrow(rows, "number long, version int, phrase long")


def recurring_spans(documents: DataFrame, recurring: DataFrame, window: int) -> DataFrame:
    """number, version, start, hash, phrase and windows (their hashes) of the spans around recurring phrases.

    recurring: number, version and phrases, the hashes of the recurring phrases of that text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in chunks(batch.column(2), TEXT_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                windows = Windows(raw, offsets, window)
                texts = [t.encode().split() for t in part.column(2).to_pylist()]
                words = [w for text in texts for w in text]
                begins = windows.chosen()
                begins = begins[np.isin(windows.phrases[begins].view(np.int64), part.column(3).flatten().to_numpy())]
                located = locate(texts, list({b" ".join(words[i : i + PHRASE]) for i in begins.tolist()}))
                starts = windows.around(located) if len(located) else located
                if len(starts):
                    spans, span_hashes, hashes = windows.spans(starts)
                    text = windows.text[starts[spans]]
                    columns = [
                        part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)),
                        pa.array((starts[spans] - windows.bounds[text]).astype(np.int32)), pa.array(span_hashes.view(np.int64)),
                        pa.array(windows.least[starts[spans]].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.append(spans, len(starts)).astype(np.int32)), pa.array(hashes.view(np.int64))),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["number", "version", "start", "hash", "phrase", "windows"])

    texts = documents.where("text is not null").select(*_keys(), "text").join(recurring, ["number", "version"])
    schema = "number long, version int, start int, hash long, phrase long, windows array<long>"
    return texts.select("number", "version", "text", "phrases").mapInArrow(rows, schema)


def later_than_first(places: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rows of ``places`` (number, version, start, hash) that come after the first of their hash."""
    repeated = firsts.where("first < last").select("hash", "first")
    return places.join(repeated, "hash").where(F.struct("number", "version", "start") > F.col("first")).drop("hash", "first")


def cut(text: str | None, spans: list[dict] | None, window: int) -> tuple[int, int, str]:
    """Number of words, number cut out, and the words kept, joined by one space.

    spans: start of each span of windows to cut out, and n, its number of windows.
    """
    words = (text or "").encode().split()
    if not spans:
        return len(words), 0, b" ".join(words).decode()
    edges = np.zeros(len(words) + 1, np.int64)
    starts, sizes = (np.array([s[c] for s in spans]) for c in ("start", "n"))
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + sizes - 1 + window, 1)
    keep = np.cumsum(edges[:-1]) == 0
    return len(words), int((~keep).sum()), b" ".join([w for w, k in zip(words, keep) if k]).decode()


def drop_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and kept for every row of ``documents`` (doc_id, text).

    Words are runs of characters other than space and tab to carriage return, compared exactly.  Each
    word goes that lies in a window of ``window`` (8 at least) successive words whose sequence also starts
    earlier: in a document with a smaller doc_id, or before it in the same one.  kept: the other words,
    joined by one space.  NULL doc_ids come last; different texts under one doc_id follow
    each other by their hash, and equal rows count as one document and are cut alike.  NULL and empty
    texts have no words.  Other columns are left out.
    """
    chosen = saved(chosen_phrases(documents, window), "chosen-phrases")
    repeated = chosen.groupBy("phrase").count().where("count > 1").select("phrase")
    recurring = chosen.join(repeated, "phrase").groupBy("number", "version").agg(F.collect_set("phrase").alias("phrases"))
    spans = saved(recurring_spans(documents, recurring, window), "recurring-spans")
    place = F.struct("number", "version", "start")
    bounds = F.min(place).alias("first"), F.max(place).alias("last")
    kinds = saved(spans.groupBy("hash").agg(*bounds, F.any_value("phrase").alias("phrase"), F.any_value("windows").alias("windows")), "different-spans")
    later = later_than_first(spans.select("number", "version", "start", "hash", F.size("windows").alias("n")), kinds)
    # The first of all equal windows lies in a span that is the first of its kind, so these suffice.  Other
    # windows are equal to one of theirs only if their spans choose the same phrase, or are the same.
    several = kinds.groupBy("phrase").count().where("count > 1").select("phrase", F.lit(True).alias("several"))
    periodic = F.size(F.array_distinct("windows")) < F.size("windows")
    singles = kinds.join(several, "phrase", "left").where(F.col("several") | periodic).select("first.number", "first.version", "first.start", F.posexplode("windows").alias("at", "hash"))
    singles = singles.select("number", "version", (F.col("start") + F.col("at")).alias("start"), "hash", F.lit(1).alias("n"))
    singles = saved(singles, "single-windows")
    later = later.union(later_than_first(singles, singles.groupBy("hash").agg(*bounds)).select(later.columns))
    cuts = later.groupBy("number", "version").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [cut(*x, window) for x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            counted = [pa.array([r[i] for r in results], t) for i, t in enumerate([pa.int64(), pa.int64(), pa.string()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counted], ["doc_id", "n_words", "n_removed", "kept"])

    texts = documents.select("doc_id", "text", *_keys()).join(cuts, ["number", "version"], "left")
    return texts.select("doc_id", "text", "spans").mapInArrow(rows, "doc_id long, n_words long, n_removed long, kept string")
