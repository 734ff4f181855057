"""Periodic stretches against a search that tries every period."""

import random
from fractions import Fraction

import numpy as np
import pytest

from plushlake.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words, least, repeats):
    """Every run by comparing each word with the one a period earlier."""
    found, n = {}, len(words)
    for period in range(1, n // repeats + 1):
        start = 0
        for i in range(period, n + 1):
            if i == n or words[i] != words[i - period]:
                if i - start >= max(least, repeats * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def periodic_text(choose):
    """Made-up words with stretches that repeat, some inside others."""
    words = []
    for _ in range(choose.randrange(1, 6)):
        block = choose.choices("ab", k=choose.randrange(1, 5)) if choose.random() < 0.5 else choose.choices("abcdefgh", k=choose.randrange(1, 30))
        words += (block * choose.randrange(1, 12))[: choose.randrange(1, 200)]
    return words


@pytest.mark.parametrize(("least", "repeats"), [(24, 3), (6, 2), (1, 2)])
def test_runs_equal_brute_force(least, repeats):
    choose = random.Random(5)
    texts = [periodic_text(choose) for _ in range(300)] + [["a"] * 90, ["a", "b"] * 40, []]
    words = np.array([hash(w) for t in texts for w in t], np.int64).astype(np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    found = [[] for _ in texts]
    for text, *run in zip(*[x.tolist() for x in find_runs(words, bounds, least, repeats)]):
        found[text].append(tuple(run))
    assert found == [all_runs(t, least, repeats) for t in texts]


def test_collapsed_texts(spark):
    song = "la le " * 20
    texts = [None, "", " \t\n", "one", song, "Intro " + song + "\u00a0end é", "La la " * 20, "x\n" * 300_000, "w " * 24, "w " * 23, song]
    rows = [(i % 10, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = collapse_runs(documents.repartition(3)).collect()
    assert len(found) == len(texts)
    by_text = {(r["doc_id"], r["collapsed"]): r for r in found}
    assert {(0, ""), (1, ""), (2, ""), (3, "one"), (4, "la le"), (0, "la le"), (5, "Intro la le \u00a0end é"), (6, "La la"), (7, "x"), (8, "w")} <= set(by_text)
    assert [tuple(r) for r in by_text[5, "Intro la le \u00a0end é"]["runs"]] == [(1, 40, 2)]
    assert by_text[3, "one"]["strongest"] is None and by_text[3, "one"]["runs"] == []
    assert tuple(by_text[7, "x"]["strongest"]) == (0, 300_000, 1)
    assert collapse_runs(documents.limit(0)).count() == 0


def test_strongest_run_is_compared_exactly(spark):
    text = " ".join([*("a b c d e f g".split() * 4), "x", *("h i".split() * 20), "y", *("j k".split() * 20)])
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    best = max(row["runs"], key=lambda r: (Fraction(r["length"], r["period"]), -r["start"]))
    assert row["strongest"] == best and row["strongest"]["start"] == 29
