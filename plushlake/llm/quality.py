"""Document quality by Bradley-Terry pairwise ranking.

Each document has a score, linear in features of its text, and the better of two documents is
the one with the higher score, with a probability that is logistic in their difference.  The
weights are learned from all pairs of a good and a bad labelled document, so the label's rarity
doesn't matter.  A quantile of all labelled documents' scores becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushlake.llm.storage import saved
from plushlake.llm.wordhash import chunks, mix, word_hashes

# Width of the stretches of ranks whose documents are added up.
STRETCH = 1 / 8
# The score that stands for the threshold.
THRESHOLD = 0.3

BYTE_CLASSES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (32, *range(9, 14)),
    "stop": b".,", "mark": b"!?*#%&$|<>{}[]\\~^=+_@", "other": range(128, 256),
}


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features for each whole text: shares of byte classes, word lengths and repetition."""
    found = []
    for _, raw, offsets in chunks(texts):
        size = np.diff(offsets)
        words, bounds = word_hashes(raw, offsets)
        count = np.diff(bounds)
        owner = np.repeat(np.arange(len(count)), count)
        again = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))[: len(words)]
        distinct = np.unique(words ^ mix(owner.astype(np.uint64)), return_index=True)[1]
        columns = []
        for values in BYTE_CLASSES.values():
            belongs = np.zeros(256, bool)
            belongs[list(values)] = True
            total = np.append(0, np.cumsum(belongs[raw]))
            columns.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1))
        columns += [
            np.bincount(owner[again], minlength=len(count)) / np.maximum(count, 1),
            np.bincount(owner[distinct], minlength=len(count)) / np.maximum(count, 1) * np.log1p(count),
            np.log1p(count), np.log1p(size / np.maximum(count, 1)),
        ]
        features = np.stack(columns, axis=1)
        found.append(np.hstack([features, np.sqrt(features)]))
    return np.concatenate(found) if found else np.zeros((0, 2 * (len(BYTE_CLASSES) + 4)))


@dataclass(frozen=True)
class QualityModel:
    """Weights on standardised features and the threshold among the resulting ranks."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def ranks(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread @ self.weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """0 to 1, higher for better texts; THRESHOLD at the model's threshold."""
        at = self.ranks(text_features(texts)) - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(at, -30, 30)))


def _add_up(found: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row per group: its number and the sum of its matrices."""
    total: dict[int, np.ndarray] = {}
    for group, matrix in found:
        total[group] = total[group] + matrix if group in total else matrix
    if total:
        matrices = pa.array([m.ravel() for m in total.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), matrices], ["group", "matrix"])


def _feature_rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _products(labelled: DataFrame, model: QualityModel) -> dict[bool, np.ndarray]:
    """For good and for bad documents, a matrix per stretch of similar ranks that has any.

    It is the sum over the stretch's documents of r'r, where r is 1 and their standardised features:
    their number, sums and products.  So there are at most some hundred matrices, however many documents.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrices() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                if batch.num_rows:
                    rows = (_feature_rows(batch) - model.mean) / model.spread
                    stretch = np.floor(np.clip(rows @ model.weights, -30, 30) / STRETCH).astype(np.int64)
                    group = 2 * stretch + batch.column("good").to_numpy(zero_copy_only=False)
                    order = np.argsort(group, kind="stable")
                    groups, starts = np.unique(group[order], return_index=True)
                    rows = np.hstack([np.ones((len(rows), 1)), rows])[order]
                    yield from ((int(g), part.T @ part) for g, part in zip(groups, np.split(rows, starts[1:]), strict=True))

        return _add_up(matrices())

    def per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _add_up((g.as_py(), np.array(m.values)) for batch in batches for g, m in zip(*batch.columns, strict=True))

    schema = "group long, matrix array<double>"
    # Sorted, so that sums are the same in every run.
    parts = labelled.mapInArrow(per_task, schema).repartition("group").sortWithinPartitions("group", "matrix")
    found = parts.mapInArrow(per_group, schema).toArrow().sort_by("group")
    width = len(model.weights) + 1
    matrices = np.array(found["matrix"].to_pylist(), np.float64).reshape(-1, width, width)
    good = found["group"].to_numpy() % 2 == 1
    return {True: matrices[good], False: matrices[~good]}


def _newton_step(products: dict[bool, np.ndarray], weights: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Newton's step on the mean logistic loss over all pairs of a good and a bad document, and its gain.

    A pair's weight depends on the difference of its ranks, taken from the mean ranks of their stretches.
    """
    (n, sums, squares), (m, others, other_squares) = ((p[:, 0, 0], p[:, 0, 1:], p[:, 1:, 1:]) for p in (products[True], products[False]))
    apart = (sums @ weights / n)[:, None] - (others @ weights / m)[None, :]
    wrong = 1 / (1 + np.exp(np.clip(apart, -60, 60)))
    unsure = wrong * (1 - wrong)
    pairs = n.sum() * m.sum()
    slope = ((wrong @ m) @ sums - (n @ wrong) @ others) / pairs - penalty * weights
    mixed = sums.T @ unsure @ others
    curve = np.tensordot(unsure @ m, squares, 1) + np.tensordot(n @ unsure, other_squares, 1) - mixed - mixed.T
    step = np.linalg.solve(curve / pairs + penalty * np.eye(len(weights)), slope)
    return step, float(step @ slope)


def _cut(ranks: DataFrame, below: int) -> float:
    """Half way between the rank that is number ``below`` in ascending order and the next one."""
    low, high = ranks.agg(F.min("rank"), F.max("rank")).first()
    before = 0
    while low < high:  # narrowed to a thousandth each time
        part = F.floor((F.col("rank") - low) / (high - low) * 1000)
        parts = ranks.where(F.col("rank").between(low, high)).groupBy(part.alias("part"))
        for _, count, low, high in sorted(parts.agg(F.count("*"), F.min("rank"), F.max("rank")).collect()):
            if before + count >= below:
                break
            before += count
    upto, following = ranks.agg(F.count_if(F.col("rank") <= low), F.min(F.when(F.col("rank") > low, F.col("rank")))).first()
    return low if upto > below else (low + following) / 2


def fit_quality(documents: DataFrame, labels: DataFrame, penalty: float = 1e-3, steps: int = 25) -> QualityModel:
    """Learn from all documents (doc_id, text) with a label (doc_id, quality: 1 is good, 0 bad).

    NULL labels and labels without a document don't count.  With labels of one kind only, all
    documents rank alike and pass.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(text_features(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["doc_id", "features"])

    known = labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    # Features are much smaller than texts, so they are what is joined.
    rows = documents.select("doc_id", "text").mapInArrow(features, "doc_id long, features array<double>")
    labelled = saved(rows.join(known, "doc_id").select("good", "features"), "labelled-features")

    width = text_features(pa.array([""])).shape[1]
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    products = _products(labelled, model)
    if not len(products[True]) or not len(products[False]):
        return model
    total = products[True].sum(axis=0) + products[False].sum(axis=0)
    mean = total[0, 1:] / total[0, 0]
    spread = np.sqrt(np.maximum(np.diag(total)[1:] / total[0, 0] - mean**2, 0))
    model = replace(model, mean=mean, spread=np.where(spread < 1e-6, 1, spread))
    for _ in range(steps):
        step, gain = _newton_step(_products(labelled, model), model.weights, penalty)
        model = replace(model, weights=model.weights + step * min(1.0, 5 / max(np.linalg.norm(step), 1e-9)))
        if gain < 1e-6:
            break

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(model.ranks(_feature_rows(batch)))], ["rank"])

    # The quantile at the share of bad documents, half way to the next rank.
    ranks = saved(labelled.select("features").mapInArrow(rank, "rank double"), "labelled-ranks")
    return replace(model, threshold=_cut(ranks, int(products[False][:, 0, 0].sum())))


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row; NULL texts score as empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)), pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents`` that reach the threshold, with all their columns."""
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(text)) >= THRESHOLD))

    return documents.mapInArrow(keep, documents.schema)
