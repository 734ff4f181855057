"""Spelling variants against all pairs of words."""

import random
import re
from collections import Counter

import pytest

from plushlake.llm import spelling_variants
from plushlake.llm.spelling_variants import near_pairs


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts, least_length, least_count, ratio):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts}


def made_up_words(choose, letters, size, number):
    """Random words, and variants of them by one edit."""
    found = ["".join(choose.choices(letters, k=choose.randrange(size, size + 4))) for _ in range(number)]
    for _ in range(number):
        w, i, letter = choose.choice(found), choose.randrange(size), choose.choice(letters)
        found.append(choose.choice([w[:i] + w[i + 1 :], w[:i] + letter + w[i:], w[:i] + letter + w[i + 1 :]]))
    return found


@pytest.mark.parametrize(("letters", "size"), [("ab", 1), ("abcé", 4), ("abcdefghij", 6)])
def test_near_pairs_equal_brute_force(letters, size):
    words = sorted(set(made_up_words(random.Random(2), letters, size, 300)) - {""})
    found = list(near_pairs(words))
    assert len(found) == len(set(found))
    assert set(found) == {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(4)
    words = made_up_words(choose, "abcé", 5, 150)
    counted = [w for i, w in enumerate(words) for _ in range(choose.choice([1, 5, 6, 30, 200]))]
    choose.shuffle(counted)
    found = [choose.choice([" ", ", ", "1", "Ā"]).join(counted[i : i + 40]) for i in range(0, len(counted), 40)]
    return [*found, None, "", "ÉCBAABC " * 9, "×" * 7, "ABCABC-abcabd\n" * 20_000, found[0]]


@pytest.mark.parametrize("block", [1 << 15, 8])
def test_variants_equal_brute_force(spark, texts, block, monkeypatch):
    # Small blocks deal each group of words with an equal half out to several tasks.
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    documents = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(5)
    rows = spelling_variants.spelling_variants(documents).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == expected(texts, 6, 5, 5)


def test_no_texts(spark):
    documents = spark.createDataFrame([(None,), ("one",)], "text string")
    assert spelling_variants.spelling_variants(documents).count() == spelling_variants.spelling_variants(documents.limit(0)).count() == 0
