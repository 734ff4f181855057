"""Token ids equal those of the tokenizer libraries, and survive storage."""

import os
import random
import zlib

import numpy as np
import pytest

from plushlake.llm import piece_encoder, token_store

PARTS = ["a", "the", "  ", " ", "\n", "\n\n", "é", "'s", "don't", ".", "ing", "▁", "日本", "😀", "12", "\t", " \n", "%%%", "aaaa", "\r", "\u3000", "Th", "<s>", "e", "n", "'", "!?"]


def odd_texts() -> list[str | None]:
    """Made-up texts that mix words, white space, marks and rare characters at random."""
    choose = random.Random(4)
    texts = ["".join(choose.choices(PARTS, k=choose.randint(0, 25))) for _ in range(3000)]
    unspaced = ["".join(choose.choices(letters, k=n)) for letters in ("ACGT", "theandig", "aB3+/é漢😀") for n in (1990, 2010, 50_000)]
    return [None, "", " ", "a" * 30_000, "ab cd. " * 40_000, "x " + unspaced[0] + "  " + unspaced[1] + "\n", *unspaced, *texts]


@pytest.fixture(scope="module")
def documents(spark):
    texts = odd_texts()
    rows = [(None, "no id", 0), *[(i * 3, t, 1) for i, t in enumerate(texts)], (9, texts[3], 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)


def test_store_round_trip(spark, documents, tokenizers_dir, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    token_store.write_tokens(documents, f"{scratch}/chunks", file, end_id=2)
    rows = token_store.token_index(spark.read.parquet(f"{scratch}/chunks")).orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == documents.count()
    tokenizer, start = Tokenizer.from_file(file), 0
    texts = {i * 3: t for i, t in enumerate(odd_texts())} | {None: "no id"}
    for row in rows:
        expected = np.array([*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_planes_round_trip():
    for size in (0, 1, token_store.BLOCK_IDS, token_store.BLOCK_IDS + 5):
        ids = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
        assert (token_store.from_planes(token_store.to_planes(ids)) == ids).all()


def test_pieces_equal_library(spark, documents, tokenizers_dir):
    import sentencepiece

    file = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = {i * 3: t for i, t in enumerate(odd_texts())} | {None: "no id"}
    rows = piece_encoder.encode_documents(documents, file).collect()
    assert len(rows) == documents.count()
    for row in rows:
        expected = library.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == expected and row["decoded"] == library.decode(expected), texts[row["doc_id"]][:80]


def test_empty_table(spark, documents, tokenizers_dir, scratch):
    none = documents.limit(0)
    assert piece_encoder.encode_documents(none, os.path.join(tokenizers_dir, "piece_bpe_32k.model")).count() == 0
    token_store.write_tokens(none, f"{scratch}/none", os.path.join(tokenizers_dir, "byte_bpe_50k.json"), end_id=2)
    assert token_store.token_index(spark.read.parquet(f"{scratch}/none")).count() == 0


def test_new_words_are_encoded_together(tokenizers_dir, monkeypatch):
    import tokenizers

    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    library, calls = tokenizers.Tokenizer.from_str(tokenizer_json), []

    class Counting:
        from_str = staticmethod(lambda _: Counting())
        get_vocab = staticmethod(library.get_vocab)

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    text = "\n".join(f"word{i} next{i}, <|endoftext|>{i}." for i in range(500))
    [ids] = token_store._encoder.__wrapped__(tokenizer_json).ids([token_store.text_segments(text)])
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(calls) < 10


def test_words_are_encoded_once_whatever_marks_follow(tokenizers_dir, monkeypatch):
    import tokenizers

    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    library, chars = tokenizers.Tokenizer.from_str(tokenizer_json), []

    class Counting:
        from_str = staticmethod(lambda _: Counting())
        get_vocab = staticmethod(library.get_vocab)

        def encode_batch_fast(self, texts, **options):
            chars.extend(map(len, texts))
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    names = ["".join(random.Random(i).choices("abcdefgh", k=8)) for i in range(500)]
    text = "".join(f" {name}{mark}" for mark in ("", "!", "?!", "%%%", ":", "***", ")", ";") for name in names)
    [ids] = token_store._encoder.__wrapped__(tokenizer_json).ids([token_store.text_segments(text)])
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(chars) < 2 * len("".join(names))


def test_special_tokens_after_white_space(tokenizers_dir):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as opened:
        encoder = token_store._encoder(opened.read())
    texts = [f"a{space}<|endoftext|>{after}b" for space in ("", " ", "  ", "\n", "\n\n", " \n", "\n ", "   ") for after in ("", " ", "  ", ".", "\n")]
    for text, ids in zip(texts, encoder.ids([token_store.text_segments(t) for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_ids_do_not_depend_on_how_many_words_are_encoded_at_once(tokenizers_dir, monkeypatch):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as opened:
        tokenizer_json = opened.read()
    text = "\n".join(f"word{i} next{i}, last." for i in range(100))
    expected = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
    for size in (1, 7, 1000):
        monkeypatch.setattr(token_store, "TOGETHER", size)
        [ids] = token_store._encoder.__wrapped__(tokenizer_json).ids([token_store.text_segments(text)])
        assert np.frombuffer(ids, "<u4").tolist() == expected
