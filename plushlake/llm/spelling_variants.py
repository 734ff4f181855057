"""Spelling variants: words of a corpus that are one edit away from a much more frequent one.

Two words one edit apart share their first half or their last half.  Words with an equal half
meet in one group, which is scanned as a sorted list: the edit distances between a prefix and all
words still in question form one band of the edit matrix, kept for as long as the next word
shares the prefix.  Once no word is within one edit of a prefix, all words with it are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushlake.llm.segments import text_groups
from plushlake.llm.storage import saved
from plushlake.llm.tiles import by_group, groups, tiled

# Letters of words; only A-Z are lower-cased.
LETTERS = r"[A-Za-zÀ-ÿ]+"
# Words scanned as one list.  Larger groups are dealt out in pairs of such blocks.
BLOCK = 1 << 15
# Distinct words counted before a task hands its counts on.
COUNTED = 400_000


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs of a sorted list of distinct words that are one edit apart."""
    length = np.array([len(w) for w in words])
    letters = np.zeros((len(words), int(length.max()) + 2), np.uint32)
    for row, word in zip(letters, words):
        row[: len(word)] = np.frombuffer(word.encode("utf-32-le"), np.uint32)
    # kept[t]: the words in question after t letters, and their distances: prefixes of t - 1, t and
    # t + 1 letters against the t letters.
    kept = [(np.arange(len(words)), np.array([[2], [0], [1]], np.int8).repeat(len(words), 1))]
    i, shared = 0, 0
    while i < len(words):
        word = words[i]
        del kept[shared + 1 :]
        for t in range(shared + 1, len(word) + 1):
            lanes, band = kept[-1]
            later = int(np.searchsorted(lanes, i, "right"))
            lanes, band, letter = lanes[later:], band[:, later:], ord(word[t - 1])
            low = np.minimum(band[0] + (letters[lanes, t - 2] != letter), band[1] + 1) if t > 1 else band[1] + 1
            same = np.minimum(np.minimum(band[1] + (letters[lanes, t - 1] != letter), band[2] + 1), low + 1)
            fits = letters[lanes, t] != letter if t < letters.shape[1] else True
            high = np.minimum(band[2] + fits, same + 1)
            near = np.minimum(np.minimum(low, same), high) <= 1
            if not near.any():
                break
            kept.append((lanes[near], np.stack([low, same, high])[:, near].astype(np.int8)))
        else:
            lanes, band = kept[-1]
            off = length[lanes] - len(word) + 1
            inside = (lanes > i) & (off >= 0) & (off <= 2)
            for j in lanes[inside][band[off[inside], np.flatnonzero(inside)] == 1].tolist():
                yield i, j
            i += 1
            shared = len(commonprefix([word, words[i]])) if i < len(words) else 0
            continue
        # No later word is near this prefix: go on after the words that share it.
        i = bisect_left(words, word[:t] + "\U0010ffff", i)
        shared = len(commonprefix([word, words[i]])) if i < len(words) else 0


def count_words(documents: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """word and n, its occurrences in all texts, for words of the least length and count."""
    find = regex.compile(LETTERS).findall

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= least_length]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for texts in text_groups(batch.column(0).to_pylist()):
                counts.update(find("\n".join(texts).encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield table()
                    counts.clear()
        yield table()

    counted = documents.select("text").mapInArrow(rows, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, near and near_n for each two words one edit apart, in both directions.

    vocabulary: word (distinct, two letters at least) and n.
    """
    size = F.length("word")
    halves = []
    # A word meets those of its own length and one letter more as the shorter, and others as the longer.
    for shorter in (size, size - 1):
        first = F.floor(shorter / 2).cast("int")
        halves += [
            F.struct(shorter.alias("shorter"), F.lit(True).alias("starts"), F.left("word", first).alias("half"), F.col("word").alias("text")),
            F.struct(shorter.alias("shorter"), F.lit(False).alias("starts"), F.right("word", shorter - first).alias("half"), F.reverse("word").alias("text")),
        ]
    keys = ["shorter", "starts", "half"]
    members = saved(vocabulary.select("n", F.explode(F.array(*halves)).alias("m")).select("m.*", "n"), "word-halves")
    tile = [*keys, "low", "high"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, tile):
            shorter, starts, same_block = group["shorter"][0].as_py(), group["starts"][0].as_py(), group["low"][0] == group["high"][0]
            words, n, own = zip(*sorted(zip(*[group[c].to_pylist() for c in ("text", "n", "own")])))
            found = []
            for i, j in near_pairs(list(words)):
                a, b = (w if starts else w[::-1] for w in (words[i], words[j]))
                # Each pair counts in one group: that of the shorter word, and of equal first halves if they are.
                if min(len(a), len(b)) == shorter and (same_block or own[i] != own[j]) and (starts or a[: shorter // 2] != b[: shorter // 2]):
                    found += [(a, b, n[j]), (b, a, n[i])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])

    return by_group(tiled(members, keys, "text", BLOCK), tile).mapInArrow(rows, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root for each row of ``forms`` (word, form): the last word that the forms lead to.

    Each round doubles how far a word sees, and counts grow along forms, so rounds stay few.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = saved(roots.join(further, "root", "left").select("word", "root", "further"), "word-roots")
        if ahead.where("further is not null").isEmpty():
            return ahead.select("word", "root")
        roots = ahead.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, n, n_near, form, form_n and root for each frequent word of the texts.

    documents: text.  Words are longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased;
    those with at least ``least_length`` letters and ``least_count`` occurrences count.  n_near: how
    many of them are one inserted, deleted or replaced letter away.  form: the most frequent of these
    (ties: the smallest by code points), if it occurs ``ratio`` times as often or more; form_n: its
    occurrences; both NULL otherwise.  root: the last word that forms lead to, or the word itself.
    Repeated rows count each time, NULL and empty texts not at all; other columns are ignored.
    """
    vocabulary = saved(count_words(documents, least_length, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = saved(near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best), "near-words")
    much = -F.col("best.less") >= ratio * F.col("n")
    judged = saved(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(much, F.col("best.form")).alias("form"), F.when(much, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
