"""Repeated passages against a set of all windows seen so far."""

import random
from collections import Counter

import pytest

from plushlake.llm import repeated_passages
from plushlake.llm.repeated_passages import drop_repeated_passages


def expected(rows, window):
    """(doc_id, n_words, n_removed, kept) of distinct rows in the order of their ids."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        found[doc_id] = (doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return found


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that borrow pieces of earlier ones, share a passage, or repeat themselves."""
    choose = random.Random(6)
    found = []
    for _ in range(250):
        words = []
        for _ in range(choose.randrange(1, 6)):
            old = choose.choice(found).split() if found and choose.random() < 0.6 else choose.choices([f"w{i}é" for i in range(40)], k=60)
            at = choose.randrange(max(1, len(old)))
            words += old[at : at + choose.choice([5, 19, 20, 21, 40, 200])]
        found.append(choose.choice([" ", "\n", " \t"]).join(words))
    passage = " ".join(f"p{i}" for i in range(23))
    found += [f"x{i} {passage} y{i}" for i in range(100)]
    return [*found, None, "", " \n", "one", found[7], "la " * 90_000, "  a " * 30, found[7].upper()]


@pytest.mark.parametrize("window", [20, 9])
def test_cut_texts_equal_brute_force(spark, texts, window, monkeypatch):
    # Small shards, so that several automata search each stream.
    monkeypatch.setattr(repeated_passages, "SHARD", 50)
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(5)
    found = drop_repeated_passages(documents, window).collect()
    assert {r["doc_id"]: tuple(r) for r in found} == expected(rows, window) and len(found) == len(rows)


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(None, passage), (3, passage), (3, passage), (5, "a " + passage), (5, passage + " b"), (7, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r["doc_id"], r["n_removed"]) for r in drop_repeated_passages(documents).collect())
    assert found == {(None, 30): 1, (3, 0): 2, (5, 30): 2, (7, 0): 1}
    assert drop_repeated_passages(documents.limit(0)).count() == 0
