"""Similarity links, quality, language model and transcripts on texts."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plushlake.llm import language_model, quality, similar_documents, transcripts
from plushlake.llm.storage import BATCH_BYTES, saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: edited copies in chains, a passage that many share, repeats and odd ones."""
    choose = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = choose.choices(vocabulary, k=60)
    found = []
    for _ in range(40):
        text = choose.choices(vocabulary, k=choose.choice([6, 20, 60, 200, 600]))
        for _ in range(choose.choice([1, 1, 2, 12])):
            found.append(" ".join(text).replace("w1", "W1"))
            for _ in range(max(1, len(text) // 80)):
                text[choose.randrange(len(text))] = choose.choice(vocabulary)
    found += [" ".join([*passage, *choose.choices(vocabulary, k=choose.choice([4, 12, 40]))]) for _ in range(120)]
    found += [None, "", " \n", "one", "one", "One two three", "é\u00a0x y\tz", "long " * 50_000, "long " * 60_000, found[3], found[3]]
    return found


def linked(texts, width, percent):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    component = list(range(len(texts)))
    pairs = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    while any(component[i] != component[j] for i, j in pairs):
        for i, j in pairs:
            component[i] = component[j] = min(component[i], component[j])
    return {i: (len(s), component[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(spark, texts, width, percent):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit("x"))
    rows = similar_documents.similar_documents(documents.repartition(6), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == linked(texts, width, percent)
    again = documents.union(documents.where("doc_id = 3")).union(documents.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    kept = similar_documents.one_of_each(again, width, percent)
    assert kept.columns == documents.columns
    expected = {i for i, (_, c) in linked(texts, width, percent).items() if i == c}
    assert sorted(r["doc_id"] or -1 for r in kept.where("doc_id > 0 or doc_id is null").collect()) == sorted({-1, *expected} - {0})
    assert similar_documents.similar_documents(documents.limit(0)).count() == 0


def test_different_texts_of_one_id_each_stay(spark):
    # Made-up texts; ids 4 and 5 are repeated, once with an equal and once with another text.
    text, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(3, text), (4, text), (4, other), (4, other), (5, ""), (5, None), (5, "x y"), (6, other + " end")]
    documents = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, text_hash string")
    kept = similar_documents.one_of_each(documents)
    assert kept.columns == documents.columns
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(3, text), (4, other), (5, ""), (5, None), (5, "x y")], key=str)


def test_token_groups_find_links_between_groups(spark):
    import numpy as np
    import pyarrow as pa

    sets = [np.unique(np.random.default_rng(i // 2).integers(0, 1 << 60, 200 + i % 2).astype(np.uint64)) for i in range(8)]
    bits = np.zeros((8, similar_documents.BITS), bool)
    for row, tokens in zip(bits, sets):
        row[tokens % np.uint64(similar_documents.BITS)] = True
    packed = [b.tobytes() for b in np.packbits(bits, axis=1)]
    group = pa.table({"set_id": range(8), "n": [len(s) for s in sets], "bits": packed, "component": range(8), "own": [0] * 8, "low": [0] * 8, "high": [0] * 8})
    group = group.append_column("tokens", [[s.tobytes() for s in sets]])
    assert {frozenset(link) for link in similar_documents.group_links(group, 80)} == {frozenset((i, i + 1)) for i in range(0, 8, 2)}


def test_quality_ranks_held_out_documents(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = quality.fit_quality(documents, labels.where(~held_out))
    rows = quality.score_documents(documents, model).join(labels.where(held_out), "doc_id").select("score", "quality").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad) > 0.95
    assert sum(g >= quality.THRESHOLD for g in good) > 0.95 * len(good) and sum(b < quality.THRESHOLD for b in bad) > 0.8 * len(bad)


def test_quality_of_odd_rows(spark, texts):
    documents = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0), (10**6, 0)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    assert quality.score_documents(documents, model).where("score between 0 and 1").count() == len(texts)
    assert quality.good_documents(documents, model).columns == documents.columns
    assert quality.good_documents(documents, model).count() == len(texts)
    assert quality.score_documents(documents.limit(0), quality.fit_quality(documents, labels.limit(0))).count() == 0


def test_quality_learns_from_every_label(spark):
    # Made-up texts: all pairs of 30,000 labelled documents, most of them copies, against a plain fit.
    import numpy as np
    import pyarrow as pa

    choose = random.Random(3)
    kinds = [(" ".join(choose.choices(["word", "Other", "x1", "y!", "no.", "7"], k=choose.randrange(3, 30))), choose.random() < 0.5) for _ in range(60)]
    times = [choose.randrange(1, 1000) for _ in kinds]
    rows = [(text, int(good)) for (text, good), n in zip(kinds, times) for _ in range(n)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, quality int").repartition(5)
    model = quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))

    features, n, good = quality.text_features(pa.array([text for text, _ in kinds])), np.array(times), np.array([good for _, good in kinds])
    mean = np.average(features, axis=0, weights=n)
    assert np.allclose(model.mean, mean)
    x, pairs = (features - model.mean) / model.spread, np.outer(n[good], n[~good])
    apart = (x[good][:, None] - x[~good][None]).reshape(-1, x.shape[1])
    wrong = pairs.ravel() / pairs.sum() / (1 + np.exp(apart @ model.weights))
    assert np.abs(wrong @ apart - 1e-3 * model.weights).max() < 2e-3  # the loss over all pairs is least here
    ranks = np.sort(np.repeat(x @ model.weights, n))
    assert math.isclose(model.threshold, ranks[n[~good].sum() - 1 : n[~good].sum() + 1].mean(), abs_tol=1e-9)


def bigram_scores(tokens, is_training, is_fold):
    """Each text's log10 probability by counts of all words and pairs, one token at a time."""

    def counts(texts):
        return Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip([None, *t], t))

    learned = counts([t for i, t in enumerate(tokens) if is_training(i) and not is_fold(i)])
    seen = counts([t for i, t in enumerate(tokens) if is_training(i)])
    flat = 1 / (len(seen[0]) + 1)

    def chances(context, word, single, pair):
        return pair[context, word] / max(1, single[context]), single[word] / max(1, sum(single.values())), flat

    def near(chance):
        return 2 ** (round(4 * math.log2(chance)) / 4) if chance else 0

    held_out = []
    for text in (t for i, t in enumerate(tokens) if is_training(i) and is_fold(i)):
        for context, word in zip([None, *text], text):
            after, overall, _ = chances(context, word, *learned)
            held_out.append((learned[0][context].bit_length(), (near(after), near(overall), flat)))
    one = {order: [order > 0, 1, 1] for order in range(64)}
    mixture = {order: [x / sum(each) for x in each] for order, each in one.items()}
    for _ in range(40):
        total = {order: list(each) for order, each in one.items()}
        for order, parts in held_out:
            share = [m * p for m, p in zip(mixture[order], parts)]
            for k in range(3):
                total[order][k] += share[k] / sum(share)
        mixture = {order: [x / sum(each) for x in each] for order, each in total.items()}

    def chance(context, word):
        return sum(m * p for m, p in zip(mixture[seen[0][context].bit_length()], chances(context, word, *seen)))

    for context in [*list(seen[0])[:5], "never seen"]:
        assert sum(chance(context, word) for word in [*seen[0], "unseen"]) == pytest.approx(1)
    return [sum(math.log10(chance(c, w)) for c, w in zip([None, *t], t)) for t in tokens]


@pytest.mark.parametrize("size", [1 << 21, 3000])
def test_language_model_equals_brute_force(spark, texts, size, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", size)
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, part int").repartition(4)
    training, fold = F.col("doc_id") % 5 != 0, F.col("doc_id") % 5 == 1
    rows = {r["doc_id"]: r for r in language_model.score_texts(documents, training, fold).collect()}
    tokens = [[*words(t), None] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total, divisor = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    assert len(rows) == len(texts)
    for i, (text, score) in enumerate(zip(tokens, bigram_scores(tokens, lambda i: i % 5 != 0, lambda i: i % 5 == 1))):
        base = sum(math.log10((count[w] + 0.1) / divisor) for w in text)
        row = rows[i]
        assert (row["is_training"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (i % 5 != 0, len(text), sum(w in count for w in text), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score)


def test_language_model_beats_single_words(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    part = F.crc32(F.col("doc_id").cast("string")) % 10
    found = language_model.score_texts(documents, part != 0, part == 1).where("not is_training")
    base, score = found.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base
    assert language_model.score_texts(documents.limit(0), part != 0, part == 1).count() == 0


def test_transcript_roles_recovered(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    hidden = turns.withColumn("role", F.when(F.xxhash64("conv_id", "turn") % 4 != 0, F.col("role")))
    found = transcripts.parse_transcripts(hidden).withColumnRenamed("role", "found").join(turns, ["conv_id", "turn"])
    assert found.count() == turns.count()
    assert found.where("found = role").count() > 0.95 * turns.count()


def test_transcript_markers_and_odd_rows(spark):
    # Made-up chat turns with speakers marked in different ways.
    rows = [
        (1, 0, "System", "Be kind."), (1, 1, None, "Human: Hello?"), (1, 2, "bot", "Hi"), (1, 3, "user", None), (1, 3, "user", None), (None, None, None, None),
        (2, 0, "HUMAN ", "a: b"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = sorted([tuple(r) for r in transcripts.parse_transcripts(turns).where("conv_id = 1").collect()])
    assert [r[2] for r in found] == ["system", "user", "assistant", "user", "user"]
    assert found[1][3] == "<|user|>\nHello?\n<|end|>\n"
    assert transcripts.parse_transcripts(turns).count() == 7 and transcripts.parse_transcripts(turns.limit(0)).count() == 0


def test_known_roles_stay_however_rare_their_order():
    import numpy as np

    # Chances as counted from a large table in which no user speaks twice in a row.
    after = np.log(np.array([[1, 1e8, 1], [1, 1, 1e8], [1, 1e8, 1]]) / 1e8)
    model = transcripts.RoleModel(np.log([0.5, 0.5, 1e-8]), after, np.log(np.full((3, 128), 1 / 128)))
    assert model.decode([1, 2, 1, 1], [0] * 4, True).tolist() == [1, 2, 1, 1]
    assert model.decode([1, -1, 1, 1, -1], [0] * 5, True).tolist() == [1, 2, 1, 1, 2]


def test_transcript_texts_stay_whole_and_are_split(spark):
    # Made-up chat turns: words that look like markers, and several speakers in one text.
    rows = [
        (1, 0, "user", "Context: the report"), (1, 1, "assistant", "Answer: yes\nUser: x"), (2, 0, None, "User: hi\nthere\n**Assistant**: hello\nUser: bye"),
        (3, 0, None, "To do\nNote: this"),
    ]
    found = transcripts.parse_transcripts(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    said = [(r["conv_id"], r["rendered"].removesuffix("\n<|end|>\n")) for r in found]
    assert [x for x in said if x[0] == 1] == [(1, "<|user|>\nContext: the report"), (1, "<|assistant|>\nAnswer: yes\nUser: x")]
    assert [x for x in said if x[0] == 2] == [(2, "<|user|>\nhi\nthere"), (2, "<|assistant|>\nhello"), (2, "<|user|>\nbye")]
    assert len(said) == 6 and any(text.endswith("\nTo do\nNote: this") for _, text in said)


def test_long_conversations_are_decoded_in_bounded_stretches(spark, monkeypatch):
    monkeypatch.setattr(transcripts, "STRETCH", 50)
    monkeypatch.setattr(transcripts, "MARGIN", 5)
    kept = []
    deal = transcripts.in_stretches
    monkeypatch.setattr(transcripts, "in_stretches", lambda turns: kept.append(deal(turns)) or kept[-1])
    # Made-up chat turns of one conversation, without turn numbers or with repeated ones, many of them equal.
    rows = [(7, None if i % 2 else i % 8, "user" if i % 3 else None, "x" if i % 5 else f"t{i}") for i in range(1000)]
    found = transcripts.parse_transcripts(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert Counter((r["turn"], r["rendered"].split("\n")[1]) for r in found.collect()) == Counter((turn, text) for _, turn, _, text in rows)
    sizes = [r["count"] for r in kept[0].groupBy("stretch").count().collect()]
    assert len(sizes) >= 20 and max(sizes) <= 60


def test_tables_of_texts_without_words(spark):
    documents = spark.createDataFrame([(1, ""), (2, None), (3, " \t\n"), (None, "")], "doc_id long, text string")
    rows = similar_documents.similar_documents(documents).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in rows) == [(i, 0, i) for i in range(4)]
    assert similar_documents.one_of_each(documents).count() == 4
    model = quality.fit_quality(documents, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert quality.score_documents(documents, model).where("score between 0 and 1").count() == 4
    scored = language_model.score_texts(documents, F.col("doc_id") != 2, F.col("doc_id") == 3).collect()
    assert {r["n_tokens"] for r in scored} == {1}


def test_saved_tables_can_be_made_from_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    before = spark.conf.get(BATCH_BYTES)
    rows = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("ab"), 1000).alias("text"))
    found = [r["size"] for r in saved(rows.mapInArrow(sizes, "size long"), "sizes", batch_bytes=1 << 20).collect()]
    assert len(found) > 2 and max(found) < 2 << 20
    assert spark.conf.get(BATCH_BYTES) == before


def test_tokens_do_not_depend_on_how_many_texts_are_hashed_at_once(monkeypatch):
    texts = pa.array(["", "one two  three", None, "a" * 50 + " b", " ", "last one", ""])
    [(_, whole, bounds)] = language_model.token_hashes(texts, 1 << 20)
    for size in (1, 7, 20):
        monkeypatch.setattr(language_model, "HASHED_BYTES", size)
        [(_, tokens, found)] = language_model.token_hashes(texts, 1 << 20)
        assert tokens.tolist() == whole.tolist() and found.tolist() == bounds.tolist()


def test_blocks_of_texts_are_full_though_texts_come_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100_000)
    texts = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), 100).alias("text"), (F.col("id") % 3).cast("int").alias("part"))
    blocks = saved(language_model.pack_texts(texts), "blocks", batch_bytes=10_000).collect()
    assert sorted(i for b in blocks for i in b["doc_ids"]) == list(range(3000))
    assert all(i % 3 == b["part"] for b in blocks for i in b["doc_ids"])
    assert len(blocks) <= 12


def test_language_model_gives_python_small_batches_only(spark, texts, monkeypatch):
    asked = {}

    def noted(df, name, batch_bytes=None):
        asked[name] = batch_bytes
        return saved(df, name, batch_bytes)

    monkeypatch.setattr(language_model, "saved", noted)
    documents = spark.createDataFrame(list(enumerate(texts[:50])), "doc_id long, text string")
    scores = language_model.score_texts(documents, F.col("doc_id") % 5 != 0, F.col("doc_id") % 5 == 1)
    assert scores.count() == 50 and "MapInArrow" not in scores._jdf.queryExecution().toString()
    assert len(asked) == 3 and all(size and size <= 4 << 20 for size in asked.values())
