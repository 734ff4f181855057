"""Vector links and top-k search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plushlake.llm.top_products import top_products
from plushlake.llm.vector_links import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, codes int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: chains and clusters of near copies, exact copies and broken ones."""
    random = np.random.default_rng(2)
    found = []
    for centre in random.standard_normal((12, 16)):
        spread = random.choice([0.02, 0.06, 0.12])
        found += [centre * random.uniform(0.5, 2) + spread * random.standard_normal(16) for _ in range(40)]
    vectors = [(i, [float(np.float32(x)) for x in v], i % 3 % 2, 0) for i, v in enumerate(found)]
    copies = [(1000 + i, vectors[5][1], vectors[5][2], 0) for i in range(6)]
    nan, inf = float("nan"), float("inf")
    broken = [None, [], [0.0] * 16, [nan] * 16, [inf, *[1.0] * 15], [None, *[1.0] * 15], [1.0] * 8]
    return [*vectors, *copies, vectors[7], *[(2000 + i, v, 1, 0) for i, v in enumerate(broken)], (3000, vectors[5][1], None, 0)]


def sound(v) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_links_equal_brute_force(spark, rows):
    unique = {r[0]: r for r in rows}
    neighbours = {i: set() for i in unique}
    for i, v, label, _ in unique.values():
        for j, w, other, _ in unique.values():
            if i < j and label == other and label is not None and sound(v) and sound(w) and len(v) == len(w) and any(v) and any(w):
                a, b = np.array(v), np.array(w)
                if a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) >= 0.98:
                    neighbours[i].add(j)
                    neighbours[j].add(i)
    component = {i: i for i in unique}
    for _ in unique:
        new = {i: min([component[i], *[component[j] for j in neighbours[i]]]) for i in unique}
        if new == component:
            break
        component = new
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(neighbours[i]), component[i], component[i] == i) for i in unique
    }


def test_top_products_equal_brute_force(spark, rows):
    unique = {r[0]: np.floor(256 * np.array(r[1], np.float64)).astype(int) for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    expected = set()
    for q, v in unique.items():
        if q % 50 == 0:
            best = sorted((-int(v @ w), i) for i, w in unique.items() if i != q and len(w) == len(v))[:5]
            expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_large_vectors_take_part(spark):
    random = np.random.default_rng(5)
    vectors = {i: (random.integers(-9, 9, 3) * 2.0 ** random.choice([0, 12, 21, 22])).tolist() for i in range(1, 300)}
    vectors |= {400: [1.0, 1.0, 0.0], 401: [-1e30, 0.0, 0.0], 450: [2.0**21 + 0.5, 3.0, -1.0]}
    expected = set()
    for q, v in vectors.items():
        if q in (400, 450):
            best = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(v, w)), i) for i, w in vectors.items() if i != q)[:5]
            expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").repartition(3)
    assert {tuple(r) for r in top_products(rows, F.col("vec_id").isin(400, 450)).collect()} == expected


def test_empty_vectors_as_queries(spark):
    rows = [(50, [], 1, 0), (100, [], 1, 0), (7, [], 1, 0), (150, [1.0, 2.0], 1, 0), (8, [1.0, 0.0], 1, 0)]
    found = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, scale=1).collect()
    assert {tuple(r) for r in found} == {(50, 1, 7, 0), (50, 2, 100, 0), (100, 1, 7, 0), (100, 2, 50, 0), (150, 1, 8, 1)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert link_vectors(none).count() == 0 and top_products(none, F.col("vec_id") % 50 == 0).count() == 0
